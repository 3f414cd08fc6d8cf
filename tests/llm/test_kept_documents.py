"""Which documents stay when one of each group of near duplicates is kept, and what archives hold after damage."""

import glob
import gzip

from reelmine.llm import near_duplicates, warc

DOCS = "doc_id long, text string, kept_id int"


def test_different_texts_stay_whatever_their_ids(spark):
    fox = "the quick brown fox jumps over the lazy dog near the river bank at dawn"
    rows = [(None, "a text without an id that stands alone"), (5, "one of two texts"), (5, "that share an id"), (6, fox), (7, fox), (None, fox)]
    rows += [(8, None), (8, None), (9, None), (10, ""), (10, " "), (11, "again and again"), (11, "again and again")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame([(*r, 0) for r in rows], DOCS))
    assert kept.columns == ["doc_id", "text", "kept_id"]
    want = [(None, rows[0][1]), *rows[1:4], (8, None), (9, None), (10, ""), (10, " "), rows[-1]]
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["text"])) for r in kept.collect())
    assert near_duplicates.keep_one_of_each(spark.createDataFrame([], DOCS)).count() == 0


def test_damaged_payload_changes_what_is_read(spark, out_dir):
    # an invented archive whose payload is damaged on purpose
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    body = b"HTTP/1.0 200 OK\r\nX-Id: 1\r\n\r\nwhole"
    arc = b"filedesc://a 0.0.0.0 1999 text/plain %d\n" % len(about) + about + b"\nhttp://x/ 1.2.3.4 19990102030405 text/html %d\n" % len(body) + body
    warc.convert(spark.createDataFrame([("a", bytearray(arc))], "path string, content binary"), f"{out_dir}/whole", id_header="X-Id")
    (file,) = glob.glob(f"{out_dir}/whole/*.gz")
    with open(file, "rb") as f:
        damaged = gzip.decompress(f.read()).replace(b"whole", b"whale")
    with open(f"{out_dir}/damaged.warc.gz", "wb") as f:
        f.write(gzip.compress(damaged))
    digest = lambda path: warc.read_warc(spark, path, "X-Id").first()["payload_digest"]
    assert digest(f"{out_dir}/whole") == warc.sha1_base32(b"whole")
    assert digest(f"{out_dir}/damaged.warc.gz") == warc.sha1_base32(b"whale")
