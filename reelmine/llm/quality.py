"""Quality rules: simple text statistics, then a hashed n-gram log-likelihood ratio.

Each word and the next one, both cut to their last three characters, make an
n-gram. These are hashed into a fixed number of buckets, which gives two
multinomials: one of trusted documents, one of the whole corpus. A document's
score is the mean log ratio of the two over its n-grams, and the score alone
decides: a document goes when trusted documents hardly ever score so low.

What is low depends on how much text the ratios are fitted on. So the trusted
documents are dealt into two halves, and ratios are fitted on each. The scores
that one half gets from the ratios of the other set a threshold for those ratios.
Every trusted document thus counts in one fit and in one threshold, and none is
measured by itself. A document is judged by the mean of its two scores and of the
two thresholds, so equal documents get equal verdicts.

Only the table of log ratios is broadcast; it has one row for each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.llm.text import BLANKS, let, spaced, words
from reelmine.session import cut_lineage

BUCKETS = 10_000
# How far below the lower quartile of trusted scores a score may lie, in distances between their quartiles.
FENCE = 3.0
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Rows that are equal in these share their verdict.
def _key(prefix: str = "") -> Column:
    return F.xxhash64(f"{prefix}doc_id", f"{prefix}text")

# Characters at the end of a word that go into its n-gram.
ENDING = 3


def ngram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """For each word of a text the bucket of the n-gram that starts there."""
    endings = F.transform(words(text), lambda word: F.substring(word, -ENDING, ENDING))
    bucket = lambda *ends: F.pmod(F.xxhash64(*ends), F.lit(buckets)).cast("short" if buckets <= 1 << 15 else "int")
    return let(endings, lambda e: F.transform(e, lambda end, i: bucket(end, F.get(e, i + 1))))


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words covered by ``window``-word sequences that the text holds twice or more, first ones included."""
    n = F.greatest(F.size(tokens) - (window - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice(tokens, k + 1, n) for k in range(window)])
    hashes = F.transform(runs, lambda run: F.xxhash64(run))

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window)))
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeats(ordered: Column) -> Column:
        same = lambda p, i: F.coalesce(F.get(ordered, i)["h"] == p["h"], F.lit(False))
        again = F.filter(ordered, lambda p, i: same(p, i - 1) | same(p, i + 1))
        return let(F.sort_array(F.transform(again, lambda p: p["at"])), covered)

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(placed, repeats)).otherwise(F.lit(0))

    return F.when(F.size(tokens) > window, let(hashes, count)).otherwise(F.lit(0)).cast("long")


def without(text: Column, signs: str) -> Column:
    """A text without any of the given characters."""
    for sign in signs:
        text = F.replace(text, F.lit(sign), F.lit(""))
    return text


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed, all of the whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    return (
        docs.withColumn("tokens", words(F.col("text")))
        .withColumn("n_words", F.size("tokens").cast("long"))
        .withColumn("word_chars", F.length(without(spaced(text), " ")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", repeated_words(F.col("tokens")))
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT),
        )
        .drop("tokens")
    )


def mark_trusted(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(key, half, grams) of each document that has words: the half of the trusted documents it belongs to, if any, and its n-grams.

    ``trusted`` lists doc_ids.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).where(F.col("trusted_id").isNotNull()).distinct()
    grams = docs.select("doc_id", _key().alias("key"), ngram_buckets(F.col("text"), buckets).alias("grams")).where(F.size("grams") > 0)
    # the ids grow with the documents, so a task gets its share of them, whatever their number
    ids = ids.hint("shuffle_hash")
    half = F.when(F.col("trusted_id").isNotNull(), F.pmod(F.xxhash64("trusted_id"), F.lit(2)).cast("int"))
    return cut_lineage(grams.join(ids, F.col("doc_id") == F.col("trusted_id"), "left").select("key", half.alias("half"), "grams"))


def log_ratios(marked: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, ratio_0, ratio_1): for each half, log of target share over raw share, with one added to every count.

    The target counts cover the trusted documents of the half, the raw counts
    every document. Without target documents every ratio is 0.
    """
    targets = [F.count_if(F.col("half") == half).alias(f"target_{half}") for half in (0, 1)]
    counts = marked.select("half", F.explode("grams").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("raw"), *targets)
    total = Window.partitionBy()
    share = lambda c: (F.col(c) + 1) / (F.sum(c).over(total) + buckets)
    ratio = lambda c: F.when(F.sum(c).over(total) > 0, F.log(share(c) / share("raw"))).otherwise(F.lit(0.0))
    return cut_lineage(counts.select("bucket", ratio("target_0").alias("ratio_0"), ratio("target_1").alias("ratio_1")).coalesce(1))


def score_limit(scores: DataFrame) -> float | None:
    """The mean of the thresholds of both ratios, or None when a half has no trusted document of ``MIN_WORDS`` words.

    A threshold lies ``FENCE`` quartile distances below the lower quartile of
    the trusted documents that the ratios were not fitted on.
    """
    held_out = F.when(F.col("half") == 0, F.col("score_1")).otherwise(F.col("score_0"))
    # scores are counted in steps, whose number does not grow with the documents
    steps = scores.where(F.col("half").isNotNull() & (F.col("n") >= MIN_WORDS)).groupBy("half", F.floor(held_out * 10_000).alias("step")).count()
    quartiles = steps.groupBy("half").agg(F.percentile("step", 0.25, F.col("count")).alias("low"), F.percentile("step", 0.75, F.col("count")).alias("high")).collect()
    limits = [(low - FENCE * (high - low)) / 10_000 for _, low, high in quartiles]
    return sum(limits) / 2 if len(limits) == 2 else None


def likelihood_scores(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(key, score, good) of each document that has words: its mean log ratio, and whether that reaches the threshold.

    Without a threshold (see :func:`score_limit`) all are good.
    """
    marked = mark_trusted(docs, trusted, buckets)
    means = [F.round(F.avg(f"ratio_{half}"), 9).alias(f"score_{half}") for half in (0, 1)]
    scores = cut_lineage(
        marked.select("key", "half", F.explode("grams").alias("bucket"))
        .join(F.broadcast(log_ratios(marked, buckets)), "bucket")
        .groupBy("key")
        .agg(*means, F.count("*").alias("n"), F.min("half").alias("half"))
    )
    limit = score_limit(scores)
    score = F.round((F.col("score_0") + F.col("score_1")) / 2, 9)
    return scores.select("key", score.alias("score"), (F.lit(True) if limit is None else score >= limit).alias("good"))


def judge_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, beside its doc_id.

    ``kept`` is false for texts that fail the simple rules (fewer than 20
    words, or over 30 % of the words in repeated 8-word sequences), which
    includes null and empty texts, and else tells whether the score reaches the
    threshold. Without trusted documents every score is 0 and good enough.
    Repeated rows are judged alike; other columns are ignored.
    """
    judged = text_statistics(docs.select("doc_id", "text", _key().alias("key"))).drop("text")
    judged = judged.join(likelihood_scores(docs, trusted), "key", "left").drop("key")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce("good", F.lit(False))).drop("good")


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, with all their columns."""
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    tokens = words(F.col("row.text"))
    sound = (F.size(tokens) >= MIN_WORDS) & (repeated_words(tokens) * 100 <= F.size(tokens) * MAX_REPEAT_PERCENT)
    good = likelihood_scores(docs, trusted).where("good").select("key")
    return inner.where(sound).withColumn("key", _key("row.")).join(good, "key", "left_semi").select("row.*")
