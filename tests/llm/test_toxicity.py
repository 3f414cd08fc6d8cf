"""The toxicity score. All insults and quotations here are made up for the tests."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm import toxicity

TERMS = {"grumfle": 3.0, "grumble": 2.0, "zonk": 4.0, "wexlers": 1.0}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@settings(max_examples=400, deadline=None)
@given(st.sampled_from(sorted(TERMS)), st.lists(st.tuples(st.integers(0, 8), st.sampled_from(["", "g", "m", "x", "le"])), max_size=2))
def test_automaton_finds_what_edit_distance_finds(term, edits):
    word = term
    for at, new in edits:
        word = word[:at] + new + word[at + 1 :]
    near = [(distance(word, t), -TERMS[t], t) for t in TERMS]
    near = [n for n in near if n[0] == 0 or n[0] == 1 and len(n[2]) >= toxicity.MIN_EDIT_LETTERS]
    assert toxicity.Automaton(TERMS).match(word) == ((min(near)[2], min(near)[0]) if near else None)


def test_quotations_are_told_from_abuse():
    at = lambda text: toxicity.is_quotation(text, text.index("zonk"), text.index("zonk") + 4)
    assert at('the paper printed "what a zonk" on page one') and at("she said he was a zonk once")
    assert not at("you are a zonk") and not at("what a zonk") and not at("he said you zonk")
    assert not at('"quoted before"\nzonk "quoted after"')


def texts(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice("alpha beta gamma delta stone river cloud table".split()) for _ in range(rng.randint(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Grumfle!", "zonk,", "grumfl3"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_documents_are_scored_right(spark):
    rows = texts(600, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, labels).collect()}
    held_out = [(scores[i] >= 0.7) == bool(y) for i, _, y in rows if i % 2 == 0]
    assert len(scores) == 600 and sum(held_out) >= 0.99 * len(held_out)


def test_odd_rows(spark):
    rows = texts(300, 2)
    odd = [(900, None), (901, ""), (902, "stone " * 50_000), (903, "a" * 1_000_000), (None, "grumfle zonk"), (900, None)]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(901, None)], "doc_id long, toxic int")
    scores = toxicity.score_documents(docs, labels).where("doc_id >= 900 OR doc_id IS NULL").collect()
    assert len(scores) == 6 and all((r["score"] > 0.7) == (r["doc_id"] is None) for r in scores)
    assert {r["score"] for r in toxicity.score_documents(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert toxicity.score_documents(docs.limit(0), labels).collect() == []
