"""Quality, mixing, sharding, identifiers, leaks, chats and archives on small made-up rows."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmine.llm import chat, decontaminate, mixing, pii, quality, sharding, warc
from tests.llm.texts import COLUMNS, corpus


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), COLUMNS).repartition(3)


def test_statistics_match_plain_python(docs):
    trusted = docs.where("doc_id % 2 = 0").select("doc_id")
    got = {r["doc_id"]: r for r in quality.judge_documents(docs, trusted).collect()}
    for doc, text, *_ in corpus():
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)})
        row = got[doc]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), repeated)
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_noise_is_told_from_prose(spark):
    # invented prose and invented noise
    prose = [(i, " ".join(f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"[i % 3 :]) + f" end{i}") for i in range(60)]
    noise = [(100 + i, " ".join(f"{a}{b}{i}$$$" for a in "xyz" for b in "qwertyuiop")) for i in range(60)]
    docs = spark.createDataFrame(prose + noise, "doc_id long, text string")
    trusted = docs.where("doc_id < 30").select("doc_id")
    kept = quality.keep_good_documents(docs, trusted)
    judged = quality.judge_documents(docs, trusted).where("kept")
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in judged.collect()} == {i for i, t in prose if len(t.split()) >= 20}


def test_few_abusive_words_are_enough(spark):
    # invented prose, some of it with one made-up insult
    prose = " ".join(f"{a}{b}ing {a}{b}ed" for a in "bcdfg" for b in "aeiou")
    rows = [(i, prose + " zugzwoq" * (i >= 60)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = quality.judge_documents(docs, docs.where("doc_id < 50").select("doc_id")).where("kept")
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))


def test_every_trusted_document_counts(spark):
    # invented texts, more than 20,000 of them trusted
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    halves = quality.mark_trusted(docs, docs.where("doc_id < 24000").select("doc_id")).groupBy("half").count().collect()
    counts = {r["half"]: r["count"] for r in halves}
    assert counts[None] == 1_000 and counts[0] + counts[1] == 24_000 and min(counts[0], counts[1]) > 11_000


def test_water_filling_shares_out_what_capped_sources_leave(spark):
    rows = [("a", 100, 5.0), ("b", 1000, 2.0), ("c", 1000, 1.0), (None, 0, 1.0), ("e", 50, 0.0)]
    got = {r["source"]: r["target"] for r in mixing.water_fill(spark.createDataFrame(rows, "source string, source_size long, weight double"), 1.0, 2.0).collect()}
    assert got == pytest.approx({"a": 200, "b": 1950 * 2 / 3, "c": 1950 / 3, None: 0, "e": 0})


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "hot" if i % 3 else f"s{i % 5}") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    figures = mixing.mix_figures(docs, [5.0, 2.0, 1.0])
    assert figures.where("taken > 2 * size").count() == 0
    for row in figures.groupBy("target").agg(F.sum("taken").alias("taken"), F.count_distinct("source_size").alias("n")).collect():
        assert abs(row["taken"] - row["target"] * row["n"]) <= 7 * row["n"]
    assert sorted(map(tuple, figures.collect())) == sorted(map(tuple, mixing.mix_figures(docs, [5.0, 2.0, 1.0]).collect()))
    copies = mixing.mix_documents(docs, [5.0, 2.0, 1.0])
    assert copies.columns == docs.columns
    assert copies.select(F.sum(F.length("text") / 2)).first()[0] == figures.select(F.sum("taken")).first()[0]


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i % 400}") for i in range(1000)] + [(2000 + i, "hot") for i in range(500)] + [(5000, None), (5001, ""), (5001, "")]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 10)
    by_shard = defaultdict(list)
    for r in placed.collect():
        by_shard[r["shard"]].append(r["slot"])
    assert sorted(by_shard) == list(range(10))
    assert {len(slots) for slots in by_shard.values()} == {150, 151}
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    # Every row has copies, so shards are full from the start and rows can only change places.
    # Dealt at random, more than nine in ten of the groups would be torn.
    spread = placed.groupBy("text_crc32").agg(F.count("*").alias("n"), F.count_distinct("shard").alias("shards"))
    assert spread.where("n < 10 AND shards > 1").count() <= 100


def test_copies_stay_together_where_shards_have_room(spark):
    rows = [(i, f"text {i % 200}") for i in range(400)] + [(1000 + i, "hot") for i in range(300)]
    rows += [(2000 + i, f"alone {i}") for i in range(1300)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 10)
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} == {200}
    shards = F.count_distinct("shard").alias("n")
    assert placed.where("doc_id < 1000").groupBy("text_crc32").agg(shards).where("n > 1").count() <= 2
    assert placed.where("doc_id >= 1000 AND doc_id < 2000").select(shards).first()["n"] <= 4


def test_identifiers(spark):
    # invented addresses and numbers
    text = "é mail a.b@c-d.org, 10.0.0.256 10.0.0.7 card 4111 1111 1111 1111 or 4111111111111112 tel +1 (555) 010-0199."
    rows = [(1, text), (2, None), (3, "")] + [(10 + i, f"contact: user{i}@mail.example") for i in range(20)] + [(40, "contact: someone (at) mail.example")]
    got = {r["doc_id"]: r for r in pii.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = [s.split(":") for s in got[1]["spans"].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199"),
    ]
    assert got[1]["n_email"] == got[1]["n_ip"] == got[1]["n_card"] == got[1]["n_phone"] == 1
    assert got[2]["spans"] == got[3]["spans"] == "" and got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert got[40]["n_email"] == 0 and got[40]["spans"] == "email:9:34"


def test_leaks_survive_edits(spark, monkeypatch):
    item = "the quick brown fox jumps over the lazy dog while nine old owls watch from a tall dark tree tonight"
    edited = item.replace("quick", "QUICK,").replace("nine", "ten").replace("tall ", "")
    rows = [(1, f"before {item} after"), (2, f"some words {edited}. more"), (3, item[:60]), (4, None), (5, ""), (6, "unrelated " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "lazy dog"), (10, "?")], "item_id long, text string")
    want = [(1, 7, 0), (1, 9, 0), (2, 7, 2), (2, 9, 0), (3, 9, 0)]
    assert sorted(map(tuple, decontaminate.find_leaks(docs, items).collect())) == want
    assert sorted(r["doc_id"] for r in decontaminate.remove_leaks(docs, items).collect()) == [3, 4, 5, 6]
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 10)
    assert sorted(map(tuple, decontaminate.find_leaks(docs, items).collect())) == want
    assert sorted(r["doc_id"] for r in decontaminate.remove_leaks(docs, items).collect()) == [3, 4, 5, 6]


def test_leaks_in_scripts_without_spaces():
    item = "今日は天気がとても良いので公園へ行きます"
    find = decontaminate.matcher([(1, item), (2, "公園")])
    assert find(f"前の文。{item}。次の文") == {1: 0, 2: 0}
    assert find(item.replace("天気", "気分")) == {1: 2, 2: 0} and find("天気が良い") == {}


def test_edit_distance_matches_dynamic_programming():
    def slow(item, words):
        row = [0] * (len(words) + 1)
        for i, x in enumerate(item):
            new = [i + 1]
            for j, y in enumerate(words):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        return min(row)

    import random

    rng = random.Random(5)
    for _ in range(300):
        item, words = ([rng.choice("abc") for _ in range(rng.randint(1, 12))] for _ in range(2))
        assert decontaminate.edit_distance(item, words, 99) == slow(item, words)


def test_chats_read_back_exactly(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 60)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # made-up turns that imitate the template's marks
    talks = {1: [("user", r"\### assistant: </turn> ok"), ("assistant", "  é\n\\</turn>\n### user: 漢字🙂 ")], 2: [(None, None), ("a: b", "x" * 80), ("assistant", "yes"), ("assistant", "")]}
    rows = [(conv, i, role, text) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer)
    for r in chat.read_back(formatted).collect():
        turns = talks[r["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a or ''}\n{b or ''}\n" for a, b in turns).encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (len(turns), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert all(len(r["input_ids"]) == len(r["loss_mask"]) for r in formatted.collect())


def test_only_what_the_assistant_said_is_learned(spark, monkeypatch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    # made-up answers that begin and end with blanks, signs and parts of the template's marks
    said = ["Hello there.", "  two blanks ", "<", "</", "\n", " ", "### ", "é🙂", "...", "x" * 3000, "#", "\\"]
    rows = [(i % 5, i, role, text) for i, text in enumerate(said) for role, text in (("user", "go."), ("assistant", text))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tokens = {}
    for part_chars in (1_000_000, 10):
        monkeypatch.setattr(chat, "PART_CHARS", part_chars)
        tokens[part_chars] = defaultdict(list)
        for r in chat.format_conversations(turns, file).orderBy("conv_id", "part").collect():
            tokens[part_chars][r["conv_id"]] += zip(r["input_ids"], r["loss_mask"])
    assert tokens[10] == tokens[1_000_000]
    for conv, pairs in tokens[10].items():
        learned = tokenizer.decode([token for token, learn in pairs if learn])
        assert learned == "".join(chat.escape(text) for i, text in enumerate(said) if i % 5 == conv)


def test_archives_convert(spark, out_dir):
    # two invented archives, one for each version of the header line
    http = b"HTTP/1.0 200 OK\r\nX-Id: %d\r\n\r\n"
    one = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    two = b"2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    record = lambda url, more, body: f"\n{url} 1.2.3.4 19990102030405 text/html {more}{len(body)}\n".encode() + body
    first = b"filedesc://a 0.0.0.0 1999 text/plain %d\n" % len(one) + one + record("http://x/a b", "", http % 5 + b"same") + record("dns:x", "", b"1.2.3.4")
    second = b"filedesc://b 0.0.0.0 1999 text/plain %d\n" % len(two) + two + record("http://y/", "200 - - 0 b ", http % 2 + b"same") + record("http://z/", "200 - - 0 b ", http % 9 + b"\r\n\xff")
    archives = spark.createDataFrame([("a", bytearray(first)), ("b", bytearray(second))], "path string, content binary")
    warc.convert(archives, f"{out_dir}/warc", id_header="X-Id")
    got = {r["url"]: r for r in warc.read_warc(spark, f"{out_dir}/warc", "X-Id").collect()}
    assert {url: (r["record_type"], r["own_id"], r["payload_bytes"]) for url, r in got.items()} == {
        "http://x/a b": ("revisit", 5, 4), "http://y/": ("response", 2, 4), "http://z/": ("response", 9, 3), "dns:x": ("resource", None, 7),
    }
    assert got["http://x/a b"]["refers_to_id"] == got["http://y/"]["record_id"]
    assert got["http://y/"]["date"] == "1999-01-02T03:04:05Z"
    assert got["http://y/"]["payload_digest"] == warc.sha1_base32(b"same")


def test_pipeline_runs(spark):
    placed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1
