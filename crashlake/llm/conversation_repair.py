"""Report the faults of conversations, and repair them with the cheapest edits.

Conversations are sorted and stream through the tasks message by message. A
task holds only the messages whose edits aren't certain yet, so one very long
conversation takes time but no more memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.edit_paths import Repair

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PROPER_PAIRS = {"su", "ua", "au"}
BATCH_ROWS = 2000

Message = tuple[int | None, str, str, int]  # turn, role, text and fault


def _in_order(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages by conversation and turn (nulls first), with each one's first fault; equal turns go by role and text."""
    messages = rows.select(
        F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
        *[F.coalesce(F.col(source), F.lit(" ")).alias(name) for source, name in ((role, "role"), (text, "text"))],
    ).repartition("key")
    earlier = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(0)
    )
    ordered = messages.withColumn("copy", earlier).sortWithinPartitions("key", "turn", "role", "text", "copy")
    return ordered.select("key", "turn", "role", "text", fault.alias("fault"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Message]]]:
    """Each conversation's key and its messages, which must be read before the next conversation."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    following = next(rows, None)

    def messages(key: object) -> Iterator[Message]:
        nonlocal following
        while following is not None and following[0] == key:
            yield following[1:]
            following = next(rows, None)

    while following is not None:
        yield following[0], messages(following[0])


def _report(key: object, messages: Iterator[Message]) -> tuple:
    repair, counts, edits, digest = Repair(), [0, 0, 0, 0], [], hashlib.sha256()
    first = last = before = None
    turns = illegal = written = 0

    def write(found: Iterator[tuple[str, str | None, str | None]]) -> None:
        nonlocal written
        for edit, role, text in found:
            edits.append(edit)
            if role is not None:
                digest.update(f"{chr(10) * (written > 0)}{role}:{text}".encode())
                written += 1

    for turn, role, text, fault in messages:
        counts[fault] += 1
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        illegal += before is not None and before + role[:1] not in PROPER_PAIRS
        before = role[:1]
        write(repair.add(role, text, fault in (BLANK, DUPLICATE), fault == TRUNCATED))
    write(repair.finish())
    gaps = last - first + 1 - turns if turns else 0
    return (key, gaps, *counts[1:], illegal, repair.cost, "".join(edits), digest.hexdigest())


def _repaired(key: object, messages: Iterator[Message]) -> Iterator[tuple]:
    repair, place = Repair(), 0
    found = chain.from_iterable(repair.add(r, t, f in (BLANK, DUPLICATE), f == TRUNCATED) for _, r, t, f in messages)
    for edit, role, text in chain(found, (last for _ in (0,) for last in repair.finish())):
        if role is not None:
            yield key, place, edit, role, text
            place += 1


def _streamed(rows: DataFrame, results: Callable[[object, Iterator[Message]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """``results`` of every conversation, in batches of bounded size."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, f.type) for column, f in zip(zip(*waiting), arrow)], schema=arrow)

        for key, messages in _conversations(batches):
            for row in results(key, messages):
                waiting.append(row)
                if len(waiting) == BATCH_ROWS:
                    yield batch()
                    waiting = []
        if waiting:
            yield batch()

    return rows.mapInArrow(stream, schema)


def report_conversations(
    rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that give it the order ``(s?(ua)+)?``.

    Letters are the initials of the roles system, user and assistant. The columns
    after the key are ``gaps`` (turns missing between the first and the last),
    messages whose first fault is ``blank``, ``duplicate`` (role and text occurred
    before) or ``truncated`` (no full stop, exclamation or question mark at the
    end), ``illegal`` pairs of neighbouring roles, the edits' ``cost``, their
    initials as ``audit`` (see :class:`~crashlake.llm.edit_paths.Repair`), and
    ``repaired_sha256``, a digest of the repaired lines ``role:text``.

    Blank and duplicate messages must go. A null role or text counts as one
    space. Null turns come first and don't count as gaps. Messages with the same
    turn go by role and text. A null key is a conversation too; no rows, no
    conversation. Other columns don't matter.
    """
    schema = T.StructType([
        T.StructField(key, rows.schema[key].dataType), *[T.StructField(c, T.LongType()) for c in COUNTS],
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType()),
    ])
    return _streamed(_in_order(rows, key, turn, role, text), lambda k, messages: iter([_report(k, messages)]), schema)


def repair_conversations(
    rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The messages after the edits of :func:`report_conversations`: the key, ``place`` from 0, ``edit``, role and text."""
    schema = T.StructType([
        T.StructField(key, rows.schema[key].dataType), T.StructField("place", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in ("edit", role, text)],
    ])
    return _streamed(_in_order(rows, key, turn, role, text), _repaired, schema)
