"""Duplicate finders against brute force over every window, string and pair of sets."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelmine.llm import near_duplicates, passages, suffixes
from tests.llm.texts import COLUMNS, corpus


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(items, length, seen):
    marks = [False] * len(items)
    for i in range(len(items) - length + 1):
        if seen[tuple(items[i : i + length])] > 1:
            marks[i : i + length] = [True] * length
    return marks


def brute_passages(docs, length=35):
    seen = Counter(tuple(w[i : i + length]) for _, t in docs for w in [words_of(t)] for i in range(len(w) - length + 1))
    out = []
    for doc, text in docs:
        gone = covered(words_of(text), length, seen)
        kept = " ".join(w for w, g in zip(words_of(text), gone) if not g)
        out.append((doc, len(gone), sum(gone), kept))
    return sorted(out)


def brute_strings(docs, length=400):
    seen = Counter(b[i : i + length] for _, t in docs for b in [(t or "").encode()] for i in range(len(b) - length + 1))
    out = []
    for doc, text in docs:
        body, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for i in range(len(body) - length + 1):
            if seen[body[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(body, gone) if not g)
        out.append((doc, len(body), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def brute_groups(docs):
    sets = {}
    for doc, text in docs:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    label = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((label[a], label[b]), reverse=True)
            label = {d: new if x == old else x for d, x in label.items()}
    return sorted((doc, len(s), label[doc]) for doc, s in sets.items())


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def test_repeated_passages_match_brute_force(docs, rows):
    got = sorted(tuple(r) for r in passages.strip_repeats(docs).collect())
    assert got == brute_passages([r[:2] for r in rows])
    assert sum(r[2] for r in got) > 0


def test_repeated_strings_match_brute_force(docs, rows):
    got = sorted(tuple(r) for r in suffixes.strip_strings(docs).collect())
    assert got == brute_strings([r[:2] for r in rows])
    assert sum(r[2] for r in got) > 0


@pytest.mark.parametrize("crowd", [1, 8])
def test_strings_with_many_copies_are_not_sorted_in_one_task(spark, docs, rows, monkeypatch, crowd):
    reach = suffixes.reach

    def watched(group, *rest):
        assert np.unique(group, return_counts=True)[1].max() <= crowd
        return reach(group, *rest)

    monkeypatch.setattr(suffixes, "CROWD", crowd)
    monkeypatch.setattr(suffixes, "reach", watched)
    # made-up notice inside made-up texts: whole, cut short on either side, and at the edges of a text
    notice = "".join(chr(97 + i * i % 23) + str(i) for i in range(250))
    noise = lambda i, n: hashlib.sha512(str(i).encode()).hexdigest()[:n]
    added = [(1000 + i, noise(i, i % 90) + notice[i % 7 * 40 : len(notice) - i % 5 * 50] + noise(-i, i % 60)) for i in range(60)]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(added, "doc_id long, text string"))
    got = sorted(tuple(r) for r in suffixes.strip_strings(table).collect())
    assert got == brute_strings([r[:2] for r in rows] + added)


def test_repetitive_text(spark):
    texts = ["-" * 3000, "x" + "-" * 900 + "y", "ab" * 500 + "c", "0123456789" * 90, "-" * 399, "z" * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in suffixes.strip_strings(docs).collect()) == brute_strings(list(enumerate(texts)))
    long = spark.createDataFrame([(1, "-" * 1_000_000)], "doc_id long, text string")
    assert suffixes.strip_strings(long).first()[:4] == (1, 1_000_000, 1_000_000, 1)


def test_groups_match_brute_force(docs, rows):
    got = sorted(tuple(r) for r in near_duplicates.group_documents(docs).collect())
    assert got == brute_groups([r[:2] for r in rows])
    assert any(doc != group for doc, _, group in got)


def test_one_document_of_each_group_stays(docs, rows):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [doc for doc, _, group in brute_groups([r[:2] for r in rows]) if doc == group]


def test_repeated_rows_are_copies(spark):
    text = " ".join(f"w{i}" for i in range(120))
    twice = spark.createDataFrame([(1, text), (1, text), (2, "short")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["n_removed"]) for r in passages.strip_repeats(twice).collect()) == [(1, 120), (1, 120), (2, 0)]
    assert sorted((r["doc_id"], r["n_removed"]) for r in suffixes.strip_strings(twice).collect()) == [(1, len(text)), (1, len(text)), (2, 0)]
    assert near_duplicates.keep_one_of_each(twice).count() == 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert passages.strip_repeats(empty).count() == 0
    assert suffixes.strip_strings(empty).count() == 0
    assert near_duplicates.group_documents(empty).count() == 0


def test_large_group_spans_several_leaves(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF_DOCS", 4)
    monkeypatch.setattr(near_duplicates, "FAN_OUT", 2)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[: i + 1] + ["x"] * (i > 0) + base[i + 1 :])) for i in range(30)]
    got = near_duplicates.group_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == brute_groups(rows)


def test_connected_leaves_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF_DOCS", 8)
    monkeypatch.setattr(near_duplicates, "ENVOYS", 2)
    counts, leaf_pairs = [], near_duplicates.leaf_pairs

    def counted(leaves):
        pairs = leaf_pairs(leaves)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "leaf_pairs", counted)
    base = [f"w{i}" for i in range(140)]
    rows = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1 :])) for i in range(120)]
    got = near_duplicates.group_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == {0}
    # 15 leaves make 120 pairs
    assert counts[0] <= 30


def test_blind_trie_sorts():
    rng = np.random.default_rng(1)
    strings = [bytes(rng.integers(97, 99, 6).astype(np.uint8)) for _ in range(50)]
    assert [strings[i] for i in suffixes.blind_order(strings)] == sorted(strings)
