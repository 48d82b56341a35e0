"""Chat formatting: conversations as one training text each, with a loss mask.

A turn is written as ``<turn>ROLE``, a line feed, the text and ``</turn>`` with a line feed.
Inside texts and roles a backslash goes before every backslash and ``<``, and in
roles also before line feeds, so no text can forge a marker and reading back is
exact. The texts of a whole batch are assembled as bytes: segment lengths give
offsets, offsets give scatter positions, and headers and contents are copied
into one preallocated buffer that becomes the output column.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.text import string_buffers

OPEN, BREAK, CLOSE = b"<turn>", b"\n", b"</turn>\n"
TURN = re.compile(r"<turn>((?:[^\\\n]|\\.)*+)\n((?:[^\\<]|\\.)*+)</turn>\n", re.S)
ESCAPED = re.compile(r"\\(.)", re.S)


def _put(out: np.ndarray, at: np.ndarray, marker: bytes) -> None:
    out[at[:, None] + np.arange(len(marker))] = np.frombuffer(marker, dtype=np.uint8)


class _Escaped:
    """Bytes of a string column with the places where escapes are needed."""

    def __init__(self, column: pa.Array, special: bytes):
        self.offsets, self.raw = string_buffers(column)
        self.special = np.isin(self.raw, np.frombuffer(special, dtype=np.uint8))
        before = np.concatenate(([0], np.cumsum(self.special)))
        self.before = before
        self.lengths = np.diff(self.offsets) + np.diff(before[self.offsets])

    def copy_to(self, out: np.ndarray, at: np.ndarray) -> None:
        shift = np.repeat(at - self.offsets[:-1] - self.before[self.offsets[:-1]], np.diff(self.offsets))
        place = shift + np.arange(len(self.raw)) + self.before[1:]
        out[place] = self.raw
        out[place[self.special] - 1] = ord("\\")


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted texts of lists of (turn, role, text), and the loss spans in code points."""
    flat, bounds = turns.flatten(), turns.offsets.to_numpy()
    bounds = bounds - bounds[0]
    roles, texts = flat.field("role"), flat.field("text")
    role, text = _Escaped(roles, b"\\<\n"), _Escaped(texts, b"\\<")
    sizes = len(OPEN) + role.lengths + len(BREAK) + text.lengths + len(CLOSE)
    starts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    out = np.empty(starts[-1], dtype=np.uint8)
    at_role = starts[:-1] + len(OPEN)
    at_text = at_role + role.lengths + len(BREAK)
    _put(out, starts[:-1], OPEN)
    role.copy_to(out, at_role)
    _put(out, at_text - len(BREAK), BREAK)
    text.copy_to(out, at_text)
    _put(out, at_text + text.lengths, CLOSE)
    edges = starts[bounds]
    formatted = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(edges), pa.py_buffer(out)).cast(pa.string())
    points = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    learnt = np.flatnonzero(pa.compute.equal(roles, "assistant").fill_null(False).to_numpy(zero_copy_only=False))
    origin = points[np.repeat(edges[:-1], np.diff(bounds))]
    first = points[at_text[learnt]]
    spans = pa.StructArray.from_arrays(
        [pa.array(first - origin[learnt]), pa.array(points[(at_text + text.lengths)[learnt]] - first)],
        names=["start", "length"])
    return formatted, pa.ListArray.from_arrays(pa.array(np.searchsorted(learnt, bounds).astype(np.int32)), spans)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted`` and ``loss``.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    Turns follow their number, then role and text, so ties and repeated rows are
    kept in a defined order; missing numbers come first. Null roles and texts
    count as empty. ``loss`` lists the spans (start and length in code points of
    the formatted text) of the assistant's texts, which a model learns.
    """

    def run(batches):
        for batch in batches:
            formatted, loss = assemble(batch.column(1))
            counts = pa.compute.list_value_length(batch.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, formatted, loss],
                                             names=["conv_id", "n_turns", "formatted", "loss"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(run, "conv_id long, n_turns long, formatted string, "
                                   "loss array<struct<start: long, length: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted conversation was made from."""
    return [(ESCAPED.sub(r"\1", m[1]), ESCAPED.sub(r"\1", m[2])) for m in TURN.finditer(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and summarise what they hold.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per
    turn), loss_chars and loss_sha256 (of the unescaped text under the loss mask)
    and formatted_chars.
    """

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches):
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(batch.column(i).to_pylist() for i in range(3))):
                turns = read_turns(text)
                learnt = "".join(ESCAPED.sub(r"\1", text[s["start"]:s["start"] + s["length"]]) for s in loss)
                rows.append({"conv_id": conv, "n_turns": len(turns),
                             "turns_sha256": digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             "loss_chars": len(learnt), "loss_sha256": digest(learnt), "formatted_chars": len(text)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
