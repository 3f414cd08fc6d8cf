"""Convert legacy ARC archives to WARC.

The first record of an ARC file names its version and the fields of the header
lines that follow; each header line ends with the length of its record. From
these the converter makes WARC records: identifiers that depend only on the
place in the archive, ISO timestamps, record types, and SHA-1 digests. A record
whose payload was already stored becomes a ``revisit`` of the first one.

WARC files are written by Spark's text writer with gzip: every row is one
record, and the line separator supplies its closing line break.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of records that one batch between Spark and Python holds, about.
BATCH_BYTES = 8_000_000
RECORDS_PER_FILE = 5_000

_PARSED = pa.schema(
    [("record_id", pa.string()), ("url", pa.string()), ("date", pa.string()), ("mime", pa.string()), ("ip", pa.string()),
     ("kind", pa.string()), ("head", pa.binary()), ("payload", pa.binary()), ("digest", pa.string()),
     ("payload_bytes", pa.int64()), ("own_id", pa.int64()), ("truncated", pa.bool_())]
)
_READ = pa.schema(
    [("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()),
     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to_id", pa.string()), ("own_id", pa.int64())]
)
_DDL = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long", pa.bool_(): "boolean"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_DDL[f.type]}" for f in schema)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _batches(rows: Iterator[dict], schema: pa.Schema, weigh: str | None) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + (len(row[weigh]) if weigh else 0)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of one ARC file: offset, header fields by name, body, and whether the file ends too early."""
    file = io.BytesIO(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content)
    names: list[str] = []
    while True:
        offset = file.tell()
        line = file.readline()
        if not line:
            return
        if not line.strip():
            continue
        # URLs of old crawls may hold spaces, the fields behind them do not
        fields = line.decode("utf-8", "replace").strip().rsplit(" ", len(names) - 1 if names else 4)
        length = int(fields[-1])
        body = file.read(length)
        if not names:
            names = body.decode("utf-8", "replace").split("\n")[1].split()
            yield {"offset": offset, "kind": "warcinfo", "body": body, "short": False, "URL": fields[0],
                   "IP-address": fields[1], "Archive-date": fields[2], "Content-type": fields[3]}
        else:
            yield dict(zip(names, fields)) | {
                "offset": offset,
                "kind": "response" if fields[0].lower().startswith("http") else "resource",
                "body": body,
                "short": len(body) < length,
            }


def header(head: bytes, name: str) -> str | None:
    """The value of a header line, names compared without case."""
    for line in head.split(b"\n")[1:]:
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def read_archives(archives: DataFrame, id_header: str | None = None) -> DataFrame:
    """The records of ARC files given as (path, content), as Spark's ``binaryFile`` source reads them.

    ``own_id`` is the number in the HTTP header ``id_header``, where there is one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for r in parse_arc(content.as_py()):
                    http = r["kind"] == "response" and r["body"].startswith(b"HTTP/")
                    head, gap, payload = r["body"].partition(b"\r\n\r\n") if http else (b"", b"", r["body"])
                    own = header(head, id_header) if http and id_header else None
                    d = (r["Archive-date"] + "0" * 14)[:14]
                    yield {
                        "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.as_py()}#{r['offset']}')}",
                        "url": r["URL"], "ip": r["IP-address"], "mime": r["Content-type"], "kind": r["kind"],
                        "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z",
                        "head": head + gap, "payload": payload, "digest": sha1_base32(payload),
                        "payload_bytes": len(payload), "own_id": int(own) if own else None, "truncated": r["short"],
                    }

    return archives.select("path", "content").mapInArrow(
        lambda batches: _batches(rows(batches), _PARSED, "payload"), _ddl(_PARSED)
    )


def _render(r: dict) -> bytes:
    """A WARC record without its last line break."""
    revisit = r["first_id"] is not None
    block = r["head"] if revisit else r["head"] + r["payload"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else r['kind']}",
        f"WARC-Record-ID: <{r['record_id']}>",
        f"WARC-Date: {r['date']}",
        f"WARC-Payload-Digest: sha1:{r['digest']}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"WARC-Payload-Length: {r['payload_bytes']}",
        f"Content-Type: {'application/http; msgtype=response' if r['head'] else r['mime']}",
        f"Content-Length: {len(block)}",
    ]
    if r["kind"] != "warcinfo":
        lines += [f"WARC-Target-URI: {r['url']}", f"WARC-IP-Address: {r['ip']}"]
    if r["truncated"]:
        lines.append("WARC-Truncated: length")
    if revisit:
        lines += [
            f"WARC-Refers-To: <{r['first_id']}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n"


def convert(archives: DataFrame, folder: str, *, id_header: str | None = None, min_revisit_bytes: int = 0) -> None:
    """Write the records of ARC files as gzipped WARC files into the new folder ``folder``.

    Of the responses with equal payloads of at least ``min_revisit_bytes``, the
    one with the smallest own id (then record id) keeps its payload and the
    others refer to it. Empty payloads count like any other. A record that the
    file cuts off is kept as far as it goes and marked as truncated.
    """
    records = read_archives(archives, id_header)
    again = F.col("kind").isin("response") & (F.col("payload_bytes") >= min_revisit_bytes)
    firsts = (
        records.where(again)
        .groupBy(F.col("digest").alias("first_digest"))
        .agg(F.min(F.struct(F.coalesce("own_id", F.lit(2**63 - 1)), "record_id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("first_digest", F.col("first.record_id").alias("first_id"))
    )
    refers = F.when(again & (F.col("first_id") != F.col("record_id")), F.col("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                yield pa.RecordBatch.from_pydict({"record": [_render(r) for r in batch.slice(at, 200).to_pylist()]})

    (
        records.join(firsts, F.col("digest") == F.col("first_digest"), "left")
        .withColumn("first_id", refers)
        .drop("first_digest")
        .mapInArrow(run, "record binary")
        .select(F.col("record").cast("string").alias("record"))
        .write.option("lineSep", "\r\n")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder, compression="gzip")
    )


def parse_warc(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """The header and block of each record of one gzipped WARC file."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            head = [line]
            while (line := file.readline()).strip():
                head.append(line)
            head = b"".join(head)
            yield head, file.read(int(header(head, "Content-Length")))
            file.read(4)


def read_warc(spark: SparkSession, folder: str, id_header: str | None = None) -> DataFrame:
    """One row per response, resource or revisit record of a folder of WARC files.

    Length and digest are those of the payload found in the file. A revisit
    holds no payload, so there they are what its header says.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch.column("content"):
                for head, block in parse_warc(content.as_py()):
                    kind = header(head, "WARC-Type")
                    if kind == "warcinfo":
                        continue
                    http = header(head, "Content-Type").startswith("application/http")
                    fields, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                    own = header(fields, id_header) if id_header else None
                    revisit = kind == "revisit"
                    yield {
                        "record_id": header(head, "WARC-Record-ID").strip("<>"), "record_type": kind,
                        "url": header(head, "WARC-Target-URI"), "date": header(head, "WARC-Date"),
                        "payload_digest": header(head, "WARC-Payload-Digest").removeprefix("sha1:") if revisit else sha1_base32(payload),
                        "payload_bytes": int(header(head, "WARC-Payload-Length")) if revisit else len(payload),
                        "refers_to_id": (header(head, "WARC-Refers-To") or "").strip("<>") or None,
                        "own_id": int(own) if own else None,
                    }

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(lambda batches: _batches(rows(batches), _READ, None), _ddl(_READ))
