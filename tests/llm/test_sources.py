"""The comparison of sources against sums over all terms in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np

from reelmine.llm import divergence
from tests.llm.texts import COLUMNS, corpus


def expected(rows: list[tuple]) -> set[tuple]:
    """All result rows for rows of (text, lang, source)."""
    uses, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        small = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = [t for t in re.split(r"[\x00-\x60\x7b-\x7f]+", small) if t]
        uses[lang or ""][source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    gap = lambda p, q: (p - q) ** 2 // q
    for lang, by_source in uses.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        of = {source: shares(counts) for source, counts in by_source.items()}
        whole = shares(sum(by_source.values(), Counter()))
        for s, p in of.items():
            pairs = [(-sum(gap(p[t], of[o][t]) for t in kept), o.encode()) for o in of if o != s]
            terms = [(-gap(p[t], whole[t]), t.encode()) for t in kept if by_source[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(sorted(found)) if part == "pair" or i < 200}
    return out


def test_equals_sums_over_all_terms(spark):
    rows = corpus(n=60)
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", "c", None, "Ä")[i % 5], n, k) for i, t, _, _, n, k in rows]
    rows += [(900, None, "xx", "silent", 0, "k"), (901, "", "xx", "other", 0, "k"), (902, "!!", "fr", "silent", 0, "k")] + rows[-2:]
    got = [tuple(r) for r in divergence.audit_sources(spark.createDataFrame(rows, COLUMNS)).collect()]
    want = expected([(r[1], r[2], r[3]) for r in rows])
    assert len(got) == len(want) and set(got) == want


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], COLUMNS)).collect() == []


def test_equal_beginnings_share_a_path():
    parent, _, _, weight = divergence.plant([([(0, 5), (1, 7)], 2), ([(0, 5), (1, 7), (2, 9)], 3), ([(0, 5), (2, 9)], 1)])
    assert parent.tolist() == [-1, 0, 1, 0] and weight.tolist() == [6, 5, 3, 1]
    assert not divergence.corrections(divergence.plant([]), np.array([4, 4])).any()
