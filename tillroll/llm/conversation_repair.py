"""Repair of conversations with the cheapest edits that make user and assistant take turns.

A repaired conversation is empty, or pairs of a user's and an assistant's turn after
at most one system turn. The grammar of such turns has a symbol for every way from one
state of a conversation to another, and a symbol is the joint of two others or a
single turn. A parse fills, for each span of turns, one cell a symbol: the lowest cost
of edits that make the span fit, and the edits themselves. Cells of single turns are
closed under insertions, then spans are combined bottom-up by length. All ways to
split a span give the same cells, as any two symbols may be joined; so each span is
split once, and long conversations take little more than time in proportion.

Costs: keeping a turn 0, making it the user's or the assistant's 3, deleting it 4,
inserting an empty turn 3. Turns without text, and turns that repeat a role and text
of the conversation, must be deleted; a turn that doesn't end in ``.``, ``!`` or ``?``
costs 3 more unless deleted. Of equally cheap edits, those with the first letters
in the alphabet are taken (D, I, K, R).

Turns are taken by ``turn``, NULLs first, then role and digest of the text. A NULL role or text
is one space. Rows with a NULL ``conv_id`` are one conversation. A conversation's rows pass
through one task as a sorted stream, which keeps a letter a turn, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States of a conversation: nothing yet, after a system turn, a user's and an assistant's.
BEGUN, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {
    "s": [(BEGUN, SYSTEM)],
    "u": [(BEGUN, USER), (SYSTEM, USER), (ASSISTANT, USER)],
    "a": [(USER, ASSISTANT)],
}
Cells = dict[tuple[int, int], tuple[int, str]]

WHITE_SPACE = " \t\n\x0b\x0c\r"
CACHED_TURNS = 64


def _keep_best(cells: Cells, symbol: tuple[int, int], cost: int, audit: str) -> None:
    if symbol not in cells or (cost, audit) < cells[symbol]:
        cells[symbol] = (cost, audit)


def _join(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken as one."""
    cells: Cells = {}
    for (before, middle), (cost, audit) in left.items():
        for after in range(4):
            if (middle, after) in right:
                more = right[middle, after]
                _keep_best(cells, (before, after), cost + more[0], audit + more[1])
    return cells


def _insertions() -> Cells:
    """Cells of an empty span: any turns may be inserted."""
    cells: Cells = {(state, state): (0, "") for state in range(4)}
    one = dict(cells) | {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    while (more := _join(cells, one)) != cells:
        cells = more
    return cells


NO_TURNS = _insertions()


@lru_cache(maxsize=None)
def _turn_cells(code: str) -> Cells:
    """Cells of one turn: its role's initial, as a capital letter if truncated, or ``x`` if it must go."""
    cells: Cells = {(state, state): (DELETE, "D") for state in range(4)}
    if code != "x":
        more = TRUNCATED if code.isupper() else 0
        for role, steps in STEPS.items():
            for step in steps:
                if code.lower() == role:
                    _keep_best(cells, step, more, "K")
                elif role != "s":
                    _keep_best(cells, step, more + REROLE, "R")
    return _join(_join(NO_TURNS, cells), NO_TURNS)


def _parse(codes: str) -> tuple[int, str]:
    spans = [_turn_cells(code) for code in codes] or [NO_TURNS]
    while len(spans) > 1:
        joined = [_join(*spans[i : i + 2]) for i in range(0, len(spans) - 1, 2)]
        spans = joined + spans[2 * len(joined) :]
    return min(spans[0][symbol] for symbol in ((BEGUN, BEGUN), (BEGUN, ASSISTANT)) if symbol in spans[0])


_parse_short = lru_cache(maxsize=1 << 16)(_parse)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation.

    ``codes`` has a letter for each turn: ``s``, ``u``, ``a`` or ``o`` for its role, as a capital
    letter if its text is truncated, or ``x`` if it must be deleted.
    """
    return _parse_short(codes) if len(codes) <= CACHED_TURNS else _parse(codes)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and its rows, which follow each other, as a stream."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)


def _turns_with_digest(turns: DataFrame) -> DataFrame:
    space = F.lit(" ")
    texts = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return texts.withColumn("digest", F.sha2("text", 256))


def _in_order(rows: DataFrame, *by: str | Column) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *by)


def _examine(rows: Iterator[tuple]) -> tuple:
    """Faults and cheapest edits of one conversation from its rows (id, turn, initial, fault) in order."""
    codes, counts = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    low = high = before = None
    numbers = illegal = 0
    for _, turn, initial, fault in rows:
        if turn is not None and turn != high:
            low, high, numbers = turn if low is None else low, turn, numbers + 1
        if before is not None and before + initial not in ("su", "ua", "au"):
            illegal += 1
        before = initial
        if fault:
            counts[fault] += 1
        code = initial if initial in ("s", "u", "a") else "o"
        codes.append({None: code, "truncated": code.upper()}.get(fault, "x"))
    gaps = 0 if low is None else high - low + 1 - numbers
    return gaps, *counts.values(), illegal, *cheapest_edits("".join(codes))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row a conversation of ``turns`` (conv_id, turn, role, text) with its faults and cheapest edits.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other, and ``blank``, ``duplicate`` and ``truncated`` turns by their first fault. ``audit``
    has the initials of the edits: Keep, Rerole, Delete and Insert.
    """
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("nth") > 1, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    narrow = _turns_with_digest(turns).select("conv_id", "turn", "role", "digest", last.alias("last"))
    ordered = narrow.repartition("conv_id").withColumn("nth", nth).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "nth"
    )
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        fields = [pa.field("conv_id", first.schema.field(0).type), *(pa.field(x, pa.int64()) for x in names), pa.field("audit", pa.string())]
        found = ((conv_id, *_examine(rows)) for conv_id, rows in _by_conversation(chain([first], batches)))
        yield from _record_batches(found, pa.schema(fields))

    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    return rows.mapInArrow(examined, f"conv_id {kind}, {', '.join(f'{x} long' for x in names)}, audit string")


def _apply_edits(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of the repaired turns, from rows (id, rank, role, text); the first holds the edits."""
    audit = next(rows)[3]
    left = sum(edit != "D" for edit in audit)
    for edit in audit:
        # Keeping the first of an odd number of turns keeps a system turn; the rest are pairs.
        role = "user" if left % 2 == 0 else "assistant"
        if edit == "I":
            yield role, ""
        else:
            _, _, own, text = next(rows)
            if edit != "D":
                yield (own if edit == "K" else role), text
        left -= edit != "D"


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) that the edits of ``repairs`` leave and insert.

    A conversation's rows follow each other in one partition, in order of ``place``.
    """
    edits = repairs.select("conv_id", F.lit(0).alias("rank"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                           F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("digest"))
    rows = edits.unionByName(_turns_with_digest(turns).withColumn("rank", F.lit(1)))
    ordered = _in_order(rows, "rank", F.col("turn").asc_nulls_first(), "role", "digest")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        found = (
            (conv_id, place, *turn)
            for conv_id, rows in _by_conversation(chain([first], batches))
            for place, turn in enumerate(_apply_edits(rows))
        )
        yield from _record_batches(found, schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "rank", "role", "text").mapInArrow(edited, f"conv_id {kind}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of :func:`repaired_turns`, as lines ``role:text``. Empty ones have no row."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def digest(rows: Iterator[tuple]) -> str:
            sha = hashlib.sha256()
            for _, place, role, text in rows:
                sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            return sha.hexdigest()

        found = ((conv_id, digest(rows)) for conv_id, rows in _by_conversation(chain([first], batches)))
        yield from _record_batches(found, pa.schema([("conv_id", first.schema.field(0).type), ("sha256", pa.string())]))

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digests, f"conv_id {kind}, sha256 string")
