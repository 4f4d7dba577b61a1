"""Repair of chat transcripts whose turns were lost, repeated, cut off or given the wrong role.

A sound transcript reads ``system? (user assistant)+`` or is empty.  The cheapest edits that make
it so are found by weighted interval parsing.  The grammar is in Chomsky normal form: a symbol
``p>q`` stands for turns that lead from state p of the expected order to state q, and is made of
``p>r`` followed by ``r>q``.  A span of rows has one cell for each symbol, the least (cost, audit).
Every way to split a span gives the same cells, so spans are joined pairwise, doubling in length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.session import work_dir

# Price of an edit; Keep is free, and a cut-off turn that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACES = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_MOVES = {"s": [(_START, _SYSTEM)], "u": [(_START, _USER), (_SYSTEM, _USER), (_ASSISTANT, _USER)],
          "a": [(_USER, _ASSISTANT)]}
_ENDS = (_START, _ASSISTANT)
_IN_ORDER = {"su", "ua", "au"}

Cells = dict[int, dict[int, tuple[int, str]]]


def _offer(cells: Cells, p: int, q: int, cost: int, audit: str) -> None:
    held = cells.setdefault(p, {}).get(q)
    if held is None or (cost, audit) < held:
        cells[p][q] = (cost, audit)


def join_spans(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken as one.

    Equally cheap audits of a span never begin one another, so the least audit of the whole is made
    of the least audits of its parts.
    """
    out: Cells = {}
    for p, firsts in left.items():
        for r, (cost, audit) in firsts.items():
            for q, (more, rest) in right.get(r, {}).items():
                _offer(out, p, q, cost + more, audit + rest)
    return out


def _inserted() -> Cells:
    """Cells of an empty span: what inserted turns alone can bridge."""
    cells: Cells = {p: {p: (0, "")} for p in range(4)}
    step = {p: dict(qs) for p, qs in cells.items()}
    for p, q in _MOVES["u"] + _MOVES["a"]:
        _offer(step, p, q, INSERT, "I")
    for _ in range(3):
        cells = join_spans(cells, step)
    return cells


_GAP = _inserted()


def _row_cells(initial: str, fault: str) -> Cells:
    cells: Cells = {}
    for p in range(4):
        _offer(cells, p, p, DELETE, "D")
    if fault in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        for p, q in _MOVES.get(initial, []):
            _offer(cells, p, q, extra, "K")
        for p, q in _MOVES["u"] + _MOVES["a"]:
            _offer(cells, p, q, REROLE + extra, "R")
    return join_spans(join_spans(_GAP, cells), _GAP)


_ROWS = {(i, f): _row_cells(i, f) for i in ("s", "u", "a", "?") for f in ("", "blank", "duplicate", "truncated")}


def cheapest_repair(rows: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of rows given as (role initial or ``?``, fault or '').

    The audit has one letter for each edit in order: K keep, R rerole, D delete, I insert; of
    equally cheap repairs the one whose audit sorts first is taken.
    """
    spans = [_ROWS[row] for row in rows] or [_GAP]
    while len(spans) > 1:
        joined = [join_spans(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = joined + spans[len(joined) * 2:]
    return min(spans[0][_START][q] for q in _ENDS if q in spans[0][_START])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


class _Report:
    """What is known of one conversation while its rows pass by: a few bytes for each row."""

    def __init__(self) -> None:
        self.rows: list[tuple[str, str]] = []
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        self.rows.append(_KINDS[initial if initial in _MOVES else "?", fault])
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def values(self) -> tuple:
        cost, audit = cheapest_repair(self.rows)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        faults = [fault for _, fault in self.rows]
        illegal = sum(a + b not in _IN_ORDER for (a, _), (b, _) in zip(self.rows, self.rows[1:]))
        return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit


_KINDS = {kind: kind for kind in _ROWS}  # rows of a kind share one tuple
_REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _as_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most ``size`` rows and about 8 million characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == size or chars > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _reports(schema: pa.Schema):
    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, held = None, None
            for conv, turn, initial, fault, message in _rows(batches):
                if held is None or conv != current:
                    if held is not None:
                        yield current, *held.values()
                    current, held = conv, _Report()
                if message:
                    held.add(turn, initial, fault)
            if held is not None:
                yield current, *held.values()
        return _as_batches(rows(), schema)
    return report


def _turns(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``; ``message`` is false for rows with neither role nor text."""
    return rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                       F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
                       (F.col("role").isNotNull() | F.col("text").isNotNull()).alias("message"))


def _arrow(frame: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(frame.schema)


def repair_scripts(rows: DataFrame) -> DataFrame:
    """For each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) how to repair it.

    Rows are taken by turn (null first), then role and text.  A null role or text counts as one
    space; a row with neither is no message, and a conversation of such rows only is empty.  A row's
    first fault counts: ``blank``; ``duplicate`` of an earlier role and text; ``truncated``, not ending in
    ``.``, ``!`` or ``?``.  ``gaps`` are missing turn numbers, ``illegal`` neighbours out of order,
    ``cost`` and ``audit`` those of ``cheapest_repair``.  Other columns are ignored.

    The result holds a letter for each row, so a conversation's letters are kept together, its
    texts never are.
    """
    turns = _turns(rows).repartition("conv_id")
    stripped = F.rtrim("text", F.lit(SPACES))
    earlier = F.row_number().over(
        Window.partitionBy("conv_id", "message", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(stripped == "", "blank").when(earlier, "duplicate")
             .when(~F.substring(stripped, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    marked = turns.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text").select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "message")
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {_REPORT}"
    empty = rows.sparkSession.createDataFrame([], schema)
    return marked.mapInArrow(_reports(_arrow(empty)), schema)


def _messages(schema: pa.Schema):
    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            conv, audit, at, place, after_user = None, "", 0, 0, False

            def inserted() -> Iterator[tuple]:
                nonlocal at, place, after_user
                while audit[at:at + 1] == "I":
                    yield conv, place, "assistant" if after_user else "user", "", "I"
                    at, place, after_user = at + 1, place + 1, not after_user

            for key, script, role, text in _rows(batches):
                if script is not None:
                    yield from inserted()
                    conv, audit, at, place, after_user = key, script, 0, 0, False
                    continue
                yield from inserted()
                edit, at = audit[at], at + 1
                if edit == "D":
                    continue
                if edit == "R":
                    role = "assistant" if after_user else "user"
                yield conv, place, role, text, edit
                place, after_user = place + 1, role[0] == "u"
            yield from inserted()
        return _as_batches(rows(), schema)
    return repaired


def repaired_messages(rows: DataFrame, scripts: DataFrame) -> DataFrame:
    """The repaired transcripts: ``conv_id``, ``place`` (from 0), ``role``, ``text``, ``edit``.

    ``scripts`` are those of ``repair_scripts`` for the same rows.  Every conversation's messages come
    one after the other in one partition, and pass through without being collected.
    """
    turns = _turns(rows).where("message").select(
        "conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    leads = scripts.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("turn", "bigint"), ("role", "string"), ("text", "string"))])
    merged = leads.unionByName(turns).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, place bigint, role string, text string, edit string"
    empty = rows.sparkSession.createDataFrame([], schema)
    return merged.select("conv_id", "audit", "role", "text").mapInArrow(_messages(_arrow(empty)), schema)


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``repair_scripts`` of ``rows``, written to the shared work folder, and the ``repaired_messages``."""
    path = work_dir(rows.sparkSession, "repair_scripts", fresh=True)
    repair_scripts(rows).write.parquet(path)
    scripts = rows.sparkSession.read.parquet(path)
    return scripts, repaired_messages(rows, scripts)
