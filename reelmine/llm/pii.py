"""Find personal identifiers by their form, then by the contexts that such identifiers keep.

Emails, IP addresses, payment cards and phone numbers with a strict form are
found directly and serve as seeds. Bootstrapping goes on from there: the word
in front of a seed is a pattern; patterns and the values they introduce form a
graph. Rounds of scoring in Spark spread trust from the seeds to patterns and
back to values. A pattern that nearly always introduces one kind then marks
looser forms of that kind as well, such as ``name (at) host`` after ``mail:``.

The texts are read once. After that only the found places travel.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
MIN_CONFIDENCE = 0.9
# Different seed values that a pattern must introduce before it is trusted.
MIN_SEEDS = 5

_DIGIT = re.compile(r"[0-9]")
# An email is a run of these characters, "@" and a domain. Runs are found from the "@", as most have none.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Looking behind keeps a long run of digits from being tried at each of its places.
_FORMS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# What each form needs in a text, so that most texts skip the search.
_NEEDS = {"ip": ".", "card": "", "phone": "+"}
_LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]+(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]+)*"),
    "ip": re.compile(r"\b(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}\b"),
    "card": re.compile(r"\b[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{1,7}\b"),
    "phone": re.compile(r"\b[0-9]{2,4}[\x20./-][0-9]{3,4}(?:[\x20./-]?[0-9]{2,4}){1,2}\b"),
}

_MARK = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()), ("pattern", pa.string()), ("value", pa.string())]
)
_FOUND = "doc_id long, marks array<struct<kind:string,start:int,end:int,seed:boolean,pattern:string,value:string>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    digits = "".join(_DIGIT.findall(found))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of all emails, the leftmost first."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def seeds(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all identifiers of strict form, by kind and start."""
    yield from (("email", *span) for span in emails(text))
    digits = bool(_DIGIT.search(text))
    for kind, form in _FORMS.items():
        if digits and _NEEDS[kind] in text:
            yield from ((kind, m.start(), m.end()) for m in form.finditer(text) if _holds(kind, m[0]))


def pattern_before(text: str, start: int) -> str | None:
    """The last word in front of a place, in lower case, if it holds a letter."""
    left = text[max(0, start - 40) : start].split()
    return left[-1].lower() if left and any(c.isalpha() for c in left[-1]) else None


def find_marks(text: str) -> list[dict]:
    """Seeds, and places of looser form that don't touch one."""
    marks = [(kind, start, end, True) for kind, start, end in seeds(text)]
    taken = sorted((start, end) for _, start, end, _ in marks)
    starts, ends = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    if "@" in text or "at)" in text or "at]" in text or _DIGIT.search(text):
        for kind, form in _LOOSE.items():
            for m in form.finditer(text):
                before = bisect_left(starts, m.end())
                if not before or ends[before - 1] <= m.start():
                    marks.append((kind, m.start(), m.end(), False))
    return [
        {"kind": kind, "start": start, "end": end, "seed": seed, "pattern": pattern_before(text, start), "value": text[start:end]}
        for kind, start, end, seed in marks
    ]


def _mark_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = [find_marks(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.list_(_MARK))], names=["doc_id", "marks"])


def trusted_patterns(marks: DataFrame, *, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, kind) of the contexts that nearly always introduce identifiers of that kind.

    ``marks`` has kind, seed, pattern and value. A pattern's confidence is the
    mean trust in the different values that it introduces, of all kinds; a
    value of loose form is trusted as much as its best pattern, a seed always.
    """
    edges = cut_lineage(
        marks.where("pattern IS NOT NULL")
        .groupBy("pattern", "kind", F.xxhash64("value").alias("value"))
        .agg(F.max("seed").alias("seed"))
    )
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("values"))
    supported = edges.where("seed").groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS)
    edges = cut_lineage(edges.join(supported, ["pattern", "kind"]).join(sizes, "pattern"))
    trust = edges.select("kind", "value", F.col("seed").cast("double").alias("trust")).groupBy("kind", "value").agg(F.max("trust").alias("trust"))
    for _ in range(rounds):
        patterns = edges.join(trust, ["kind", "value"]).groupBy("pattern", "kind").agg(
            (F.sum("trust") / F.first("values")).alias("confidence")
        )
        patterns = cut_lineage(patterns)
        trust = edges.join(patterns, ["pattern", "kind"]).groupBy("kind", "value").agg(
            F.max(F.when(F.col("seed"), F.lit(1.0)).otherwise(F.col("confidence"))).alias("trust")
        )
    return patterns.where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern", "kind")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Identifiers in every document: counts and digest of the strict forms, and all spans.

    Spans read ``kind:start:end`` in code points, end exclusive, by kind in the
    order email, ip, card, phone, then by start. The digest covers the strict
    ones. Null and empty texts have none; repeated rows each get their row;
    other columns are ignored.
    """
    found = cut_lineage(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_mark_texts, _FOUND)
        .withColumn("row", F.monotonically_increasing_id())
    )
    marks = found.select("row", F.explode("marks").alias("mark")).select("row", "mark.*")
    loose = marks.where("NOT seed AND pattern IS NOT NULL")
    more = (
        loose.join(trusted_patterns(marks), ["pattern", "kind"], "left_semi")
        .groupBy("row")
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    )
    place = lambda m: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), m["kind"]).alias("k"), m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind")
    )
    listed = lambda spans: F.array_join(
        F.transform(F.sort_array(F.transform(spans, place)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    strict = F.transform(
        F.filter("marks", lambda m: m["seed"]), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    )
    count = lambda kind: F.size(F.filter("strict", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (
        found.withColumn("strict", strict)
        .join(more, "row", "left")
        .select(
            "doc_id",
            *map(count, KINDS),
            F.sha2(listed(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
            listed(F.when(F.col("more").isNull(), F.col("strict")).otherwise(F.concat("strict", "more"))).alias("spans"),
        )
    )
