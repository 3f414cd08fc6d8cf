"""Score documents for abusive language, misspelled or not.

A lexicon of abusive terms is learned from labelled documents. Its terms form a
trie, and a Levenshtein automaton walks that trie along with each word: a state
holds every place in the trie that the word can have reached with the edits
spent so far. States and moves are worked out once, when a word first needs
them, so most words leave the automaton after two or three letters.

A term can also be quoted or reported. The words and quotation marks in a
window around it decide whether it counts as abuse or as quotation, and a
logistic model on the sums of both, fitted on the same labels, gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.session import cut_lineage

# A lexicon term is in this many abusive documents and this many times likelier there; the strongest ones are taken.
MIN_DOCS, MIN_ODDS, MAX_TERMS = 3, 10.0, 1_000
# Shorter terms must match exactly: too many other words are one edit away.
MIN_EDIT_LETTERS = 5
# Labelled documents to learn from, at most; a hash of their ids chooses them.
MAX_LABELLED = 200_000
# Characters before and after a term that tell quotation from abuse.
WINDOW = 80
# Words remembered by a task, so that common ones are looked up once.
MAX_WORDS = 500_000

# Letters and digits, with the signs that stand in for letters inside a word.
WORD = re.compile(r"\w(?:[\w*@$]*\w)?")
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
# Words that introduce what someone else said, and words that address the reader.
REPORTING = {"said", "says", "called", "calls", "wrote", "quote", "quoted", "word", "term", "insult", "slur"}
REPORTING |= {"dit", "écrit", "appelé", "mot", "sagte", "schrieb", "nannte", "wort", "dijo", "escribió", "llamó", "palabra"}
ADDRESSING = {"you", "your", "you're", "u", "tu", "toi", "vous", "du", "dich", "ihr", "tú", "eres", "usted"}

FEATURES = ["abuse", "misspelled", "quoted", "n_words"]


class Automaton:
    """Finds the lexicon term within one edit of a word: an automaton over all terms at once."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.weights = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        # a state is the trie nodes reached and the edits spent on the way, 0 or 1
        self.states = [((0, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, int]] = [{}]
        self.accepted: list[tuple[str, int] | None] = [None]

    def _step(self, state: tuple[tuple[int, int], ...], letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int | None, edits: int) -> None:
            if node is not None and edits < reached.get(node, 2):
                reached[node] = edits

        for node, edits in state:
            below = self.children[node]
            reach(below.get(letter), edits)
            if not edits:
                reach(node, 1)  # the word has a letter too many
                for child in below.values():
                    reach(child, 1)  # another letter
                    reach(self.children[child].get(letter), 1)  # a letter is missing
        new = tuple(sorted(reached.items()))
        if not new:
            return -1
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
            self.moves.append({})
            self.accepted.append(self._term(new))
        return self.numbers[new]

    def _term(self, state: tuple[tuple[int, int], ...]) -> tuple[str, int] | None:
        """The term that a word ending in this state stands for, with the edits: the fewest, then the heaviest term."""
        found = [(edits, node) for node, edits in state if node in self.ends]
        found += [(1, child) for node, edits in state if not edits for child in self.children[node].values() if child in self.ends]
        terms = [(edits, -self.weights[self.ends[node]], self.ends[node]) for edits, node in found]
        terms = [t for t in terms if not t[0] or len(t[2]) >= MIN_EDIT_LETTERS]
        return (min(terms)[2], min(terms)[0]) if terms else None

    def match(self, word: str) -> tuple[str, int] | None:
        state = 0
        for letter in word:
            following = self.moves[state].get(letter)
            if following is None:
                following = self.moves[state][letter] = self._step(self.states[state], letter)
            if following < 0:
                return None
            state = following
        return self.accepted[state]


def is_quotation(text: str, start: int, end: int) -> bool:
    """Whether the term at ``start`` to ``end`` of a lower-case text is quoted or reported, not aimed at someone."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    before, after = before.rpartition("\n")[2], after.partition("\n")[0]
    opened = max(before.rfind(mark) for mark in OPENING)
    marked = opened >= 0 and sum(before.count(m) for m in set(OPENING)) % 2 == 1 and any(mark in after for mark in CLOSING)
    near = set(WORD.findall(before)[-6:])
    return 2 * marked + bool(near & REPORTING) - bool(near & ADDRESSING) >= 1


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Abusive terms with their log odds, from rows of (text, toxic): at most ``MAX_TERMS``, those that tell most first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                held[toxic].update(set(WORD.findall(text.lower())))
            words = list(held[0].keys() | held[1].keys())
            columns = [pa.array(words, pa.string()), *(pa.array([side[w] for w in words], pa.int64()) for side in held)]
            yield pa.RecordBatch.from_arrays(columns, names=["term", "clean", "toxic"])

    n = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return {}
    terms = labelled.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long").groupBy("term")
    terms = terms.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= MIN_DOCS)
    odds = (F.col("toxic") + 0.5) / (n[1] + 1) / ((F.col("clean") + 0.5) / (n[0] + 1))
    strongest = terms.select("term", F.log(odds).alias("weight"), (F.log(odds) * F.col("toxic")).alias("told")).where(odds >= MIN_ODDS)
    return {row["term"]: row["weight"] for row in strongest.orderBy(F.desc("told"), "term").limit(MAX_TERMS).collect()}


def weigh_terms(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace ``text`` by the summed weights of exact, misspelled and quoted lexicon terms and the number of words."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = Automaton(lexicon), {}
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                text = text.lower()
                words = WORD.findall(text)
                found = {}
                for word in set(words):
                    if word not in known:
                        if len(known) >= MAX_WORDS:
                            known.clear()
                        known[word] = automaton.match(word)
                    if known[word]:
                        found[word] = known[word]
                sums = [0.0, 0.0, 0.0, float(len(words))]
                for place in WORD.finditer(text) if found else ():
                    if place[0] in found:
                        term, edits = found[place[0]]
                        sums[2 if is_quotation(text, *place.span()) else edits] += lexicon[term]
                rows.append(sums)
            columns = [batch.column(c) for c in kept] + [pa.array(column, pa.float64()) for column in (zip(*rows) if rows else [()] * 4)]
            yield pa.RecordBatch.from_arrays(columns, names=kept + FEATURES)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.select(*kept, "text").mapInArrow(run, schema + "".join(f", {name} double" for name in FEATURES))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row: how likely the text is abusive, from 0 to 1.

    ``labels`` has (doc_id, toxic) of the documents to learn from, 1 for abusive
    ones; null labels are left out, and ``MAX_LABELLED`` are enough. Null texts count as empty and get a score
    like any text without abuse. Without labels of both kinds every score is 0.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = F.broadcast(cut_lineage(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)))
    lexicon = learn_lexicon(docs.join(labels, "doc_id"))
    weighed = cut_lineage(weigh_terms(docs, lexicon))
    if not lexicon:
        return weighed.select("doc_id", F.lit(0.0).alias("score"))
    features = [F.log1p(name) for name in FEATURES]
    examples = weighed.join(labels, "doc_id").select(array_to_vector(F.array(*features)).alias("features"), F.col("toxic").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.001).fit(examples)
    margin = F.lit(float(model.intercept))
    for feature, factor in zip(features, model.coefficients.toArray().tolist()):
        margin = margin + feature * factor
    return weighed.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))
