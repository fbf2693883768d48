"""Formatting conversations as training text.

Every turn becomes ``<turn>role``, a line break, the text and ``</turn>`` with a
line break.  A backslash goes before each backslash and ``<`` of a text, and also
before line breaks of a role, so no text can imitate the marks and everything
can be read back.  Whole batches are assembled at once: lengths, running offsets
and scatter positions say where each byte goes in one preallocated buffer.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = b"<turn>", b"</turn>\n"
ESCAPE, MARK, BREAK = b"\\<\n"
_TURN = re.compile(rb"<turn>((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(rb"\\(.)", re.DOTALL)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its values; null is empty."""
    full = pa.concat_arrays([pc.fill_null(column.cast(pa.large_binary()), b"")])
    _, offsets, data = full.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[full.offset:full.offset + len(full) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


class _Column:
    """A column's bytes with the escapes they need."""

    def __init__(self, column: pa.Array, special: tuple[int, ...]):
        self.data, self.offsets = _bytes_of(column)
        self.special = np.isin(self.data, special)
        self.escapes = np.append(0, np.cumsum(self.special))
        self.lengths = np.diff(self.offsets + self.escapes[self.offsets])

    def scatter(self, out: np.ndarray, starts: np.ndarray) -> None:
        """Copy every value to its start in ``out``, escapes included."""
        moved = starts - self.offsets[:-1] - self.escapes[self.offsets[:-1]]
        to = np.arange(len(self.data)) + self.escapes[1:] + np.repeat(moved, np.diff(self.offsets))
        out[to] = self.data
        out[to[self.special] - 1] = ESCAPE


def format_turns(conv: np.ndarray, roles: pa.Array, texts: pa.Array, learned: str) -> tuple[pa.Array, pa.Array]:
    """Texts and loss spans of conversations; ``conv`` holds the first row of each."""
    role, text = _Column(roles, (ESCAPE, MARK, BREAK)), _Column(texts, (ESCAPE, MARK))
    turn = len(OPEN) + role.lengths + 1 + text.lengths + len(CLOSE)
    ends = np.cumsum(turn)
    starts = ends - turn
    out = np.empty(ends[-1], dtype=np.uint8)
    for mark, at in ((OPEN, starts), (CLOSE, ends - len(CLOSE))):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, dtype=np.uint8)
    role.scatter(out, starts + len(OPEN))
    body = ends - len(CLOSE) - text.lengths
    out[body - 1] = BREAK
    text.scatter(out, body)

    offsets = np.append(starts[conv], ends[-1])
    formatted = pa.Array.from_buffers(pa.large_binary(), len(conv), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    spoken = np.flatnonzero(pc.fill_null(pc.equal(roles, learned), False).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(conv, spoken, side="right") - 1
    begin = body[spoken] - offsets[owner]
    spans = pa.StructArray.from_arrays(
        [pa.array(begin), pa.array(begin + text.lengths[spoken])], names=["begin", "end"])
    counts = np.append(0, np.cumsum(np.bincount(owner, minlength=len(conv))))
    return formatted.cast(pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``):
    ``conv_id, formatted, loss``.

    ``loss`` lists the ``begin`` and ``end`` bytes in ``formatted`` of the texts
    whose role is ``learned``, as they stand there with escapes.  Turns follow
    ``turn``, null first; equal numbers, such as repeated rows, follow role and
    text and all stay.  Null roles and texts count as empty.  Rows with a null
    ``conv_id`` form one conversation.  An empty table gives no rows.

    Conversations are spread by id and pass through a task in batches; a task
    holds one batch and the conversation that it cuts.
    """

    def emit(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [c.combine_chunks() if c.num_chunks != 1 else c.chunk(0) for c in table.columns]
        first = _starts(columns[0])
        formatted, loss = format_turns(first, columns[1], columns[2], learned)
        return pa.record_batch([columns[0].take(pa.array(first)), formatted, loss],
                               names=["conv_id", "formatted", "loss"])

    def assemble(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = int(_starts(batch.column(0))[-1])
            goes_on = held and held[-1].column(0)[-1] == batch.column(0)[0]
            if last or not goes_on:
                done = [*held, batch.slice(0, last)] if last else held
                if done:
                    yield emit(done)
                held = []
            held.append(batch.slice(last))
        if held:
            yield emit(held)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
        .mapInArrow(assemble, f"conv_id {id_type}, formatted string, loss array<struct<begin:long,end:long>>")
    )


def _starts(ids: pa.Array) -> np.ndarray:
    """Rows at which a run of equal ids begins; null equals null."""
    runs = pc.run_end_encode(ids)
    return np.append(0, np.asarray(runs.run_ends)[:-1]).astype(np.int64)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    plain = lambda x: _ESCAPED.sub(rb"\1", x).decode()
    return [(plain(role), plain(text)) for role, text in _TURN.findall(formatted.encode())]


def read_span(formatted: str, begin: int, end: int) -> str:
    """The original text of one loss span."""
    return _ESCAPED.sub(rb"\1", formatted.encode()[begin:end]).decode()
