"""Format conversations for training, with loss masks aligned to token offsets.

A conversation is rendered as one text, each turn as ``### role: text</turn>``
and a line feed. Control strings inside texts are escaped with a backslash, so
the turns can be read back exactly. The text is encoded once, and no token
reaches from a mark into a text. Turn spans and token spans are both sorted, so
binary search finds the tokens of each turn that the model should learn to write.

Turns arrive sorted by conversation and are handled as a stream. A conversation
longer than ``PART_CHARS`` is cut between two turns into several parts, so one
task never holds more than a part (or one longer turn) at a time. As tokens end
with their turns, the parts have the tokens that the whole would have.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_CHARS = 1_000_000
LEARNED_ROLE = "assistant"

_END = "</turn>\n"
_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(\\|###|</turn>)")
_ESCAPED_OR_END = re.compile(r"\\(?:\\|###|</turn>)|</turn>\n")
_ROLE_CONTROL = re.compile(r"[\\:]")
_ROLE = re.compile(r"### ((?:\\.|[^\\:])*): ", re.DOTALL)

FORMATTED = (
    "conv_id long, part int, n_turns int, formatted string, input_ids array<int>, loss_mask array<boolean>, "
    "loss_spans array<struct<start:int,end:int>>"
)
READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


def render(turns: list[tuple[str, str]]) -> tuple[list[str], list[tuple[int, int]]]:
    """The marks and texts of (role, text) turns in order, and the spans of the texts that the model should learn."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head = "### " + _ROLE_CONTROL.sub(lambda m: "\\" + m[0], role) + ": "
        body = escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += (head, body, _END)
        at += len(head) + len(body) + len(_END)
    return pieces, spans


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    at = 0
    while at < len(formatted):
        head = _ROLE.match(formatted, at)
        end = next(m for m in _ESCAPED_OR_END.finditer(formatted, head.end()) if m[0] == _END)
        yield re.sub(r"\\(.)", r"\1", head[1], flags=re.DOTALL), unescape(formatted[head.end() : end.start()])
        at = end.end()


def token_spans(pieces: list[str], offsets: list[tuple[int, int]], piece_of: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every token in the joined pieces, from its offsets inside its own piece.

    Tokenizers may leave blanks out of the offsets. Such characters count to
    the token that follows them, or to the last one of their piece.
    """
    if not offsets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    piece_ends = np.cumsum([len(piece) for piece in pieces])
    piece = np.array(piece_of)
    begins = (piece_ends - [len(piece) for piece in pieces])[piece]
    starts, ends = (np.array(side, np.int64) + begins for side in zip(*offsets))
    last = np.append(piece[1:] != piece[:-1], True)
    ends[last] = piece_ends[piece[last]]
    return np.minimum(starts, np.concatenate(([0], ends[:-1]))), ends


def align(spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[dict]]:
    """Mask of the tokens that meet a span, and the characters that those tokens cover."""
    mask, covered = np.zeros(len(ends), bool), []
    for start, end in spans:
        first = int(np.searchsorted(ends, start, "right"))
        last = int(np.searchsorted(starts, end, "left"))
        if start < end and first < last:
            mask[first:last] = True
            covered.append({"start": int(starts[first]), "end": int(ends[last - 1])})
    return mask, covered


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Training rows of (conv_id, turn, role, text): formatted text, token ids, loss mask and learned spans.

    Turns are ordered by ``turn``, then role and text; repeated rows stay. A
    null role or text counts as empty, a conversation of empty texts still has
    its marks, and null conversation ids form one conversation. Empty tables
    give no rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

        def row(key: int | None, part: int, held: list[tuple[str, str]]) -> dict:
            pieces, spans = render(held)
            encoded = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            mask, covered = align(spans, *token_spans(pieces, encoded.offsets, encoded.word_ids))
            return {
                "conv_id": key, "part": part, "n_turns": len(held), "formatted": "".join(pieces),
                "input_ids": encoded.ids, "loss_mask": mask, "loss_spans": covered,
            }

        held, chars, part, key = [], 0, 0, None
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if held and (conv != key or chars >= PART_CHARS):
                    rows.append(row(key, part, held))
                    part = part + 1 if conv == key else 0
                    held, chars = [], 0
                key = conv
                held.append((role or "", text or ""))
                chars += len(held[-1][1])
            yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema())
        if held:
            yield pa.RecordBatch.from_pylist([row(key, part, held)], schema=_arrow_schema())

    return (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, FORMATTED)
    )


def _arrow_schema() -> pa.Schema:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.schema(
        [("conv_id", pa.int64()), ("part", pa.int32()), ("n_turns", pa.int32()), ("formatted", pa.string()),
         ("input_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())), ("loss_spans", pa.list_(span))]
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, recovered from its formatted parts and learned spans alone.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` covers the learned texts, one after the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
             ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        )
        started, key = False, None
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n = loss_chars = chars = 0

        def done() -> tuple:
            return key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            rows = []
            for conv, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                if not started or conv != key:
                    if started:
                        rows.append(done())
                    started, key = True, conv
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    n = loss_chars = chars = 0
                for role, said in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n += 1
                for span in spans:
                    learned = unescape(text[span["start"] : span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        if started:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, done()))], schema=schema)

    return (
        formatted.select("conv_id", "part", "formatted", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(run, READ_BACK)
    )
