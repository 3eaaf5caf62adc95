"""Repair of conversations whose turns are missing, doubled, blank, cut short or out of turn.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn.  The cheapest edits that make one so are found by weighted CYK parsing.  A nonterminal
(p, q) stands for turns that lead this pattern from state p to state q, and the only rules
are (p, q) -> (p, r) (r, q), so the grammar is in Chomsky normal form.  A cell holds the least
(cost, audit) of each nonterminal over one span of turns, the audit being the edits' initials in
order; insertions, which use up no turn, are closed over in the cell of every single turn.  Spans are
combined bottom-up by length.  As these rules allow every split of a span, one split gives its
minimum: spans of 1, 2, 4, 8, ... turns suffice, and those of a long conversation
may be parsed in different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import id_or_lowest, map_rows, real_id, saved

# The pattern of roles, by their initials.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
SOUND_NEIGHBOURS = ("su", "ua", "au")

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_SHORT_COST = 5  # of a turn that stays although it breaks off

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

WHITE_SPACE = " \t\n\x0b\f\r"

# Turns of one conversation parsed before their span replaces them in memory.
TURNS_AT_ONCE = 1024

Cell = dict[int, dict[int, tuple[int, str]]]


def next_role(state: int) -> str:
    """The role, other than system, that the pattern expects."""
    return "assistant" if state == USER else "user"


def combined_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Audits of equal cost over the same turns never begin with one another, as they would
    differ in insertions and thereby in cost; so the least audit consists of least parts.
    """
    whole = {}
    for p, middles in left.items():
        ends = whole[p] = {}
        for r, (cost, audit) in middles.items():
            for q, (more, rest) in right.get(r, {}).items():
                if q not in ends or (cost + more, audit + rest) < ends[q]:
                    ends[q] = (cost + more, audit + rest)
    return whole


@cache
def inserted() -> Cell:
    """The cell of no turns at all: what insertions alone can do."""
    cell = {state: {state: (0, "")} for state in range(4)}
    step = {p: {q: (COSTS[INSERT], INSERT) for (s, initial), q in STEPS.items() if s == p and initial != "s"} | {p: (0, "")}
            for p in range(4)}
    for _ in range(4):
        cell = combined_cells(cell, step)
    return cell


@cache
def turn_cell(initial: str, fault: int) -> Cell:
    """The cell of one turn, with any insertions around it."""
    cell = {state: {state: (COSTS[DELETE], DELETE)} for state in range(4)}
    if fault not in (BLANK, DUPLICATE):
        more = CUT_SHORT_COST * (fault == TRUNCATED)
        for (p, role), q in STEPS.items():
            if role == initial:
                cell[p][q] = (COSTS[KEEP] + more, KEEP)
            elif role != "s":
                cell[p][q] = (COSTS[REROLE] + more, REROLE)
    return combined_cells(combined_cells(inserted(), cell), inserted())


class Span(NamedTuple):
    """What is known of neighbouring turns of a conversation."""
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    first_initial: str
    last_initial: str
    first_turn: int | None
    last_turn: int | None
    n_turns: int  # distinct turn numbers
    cell: Cell


def turn_span(turn: int | None, initial: str, fault: int) -> Span:
    return Span(int(fault == BLANK), int(fault == DUPLICATE), int(fault == TRUNCATED), 0, initial, initial, turn, turn,
                int(turn is not None), turn_cell(initial, fault))


def combined(a: Span, b: Span) -> Span:
    return Span(a.blank + b.blank, a.duplicate + b.duplicate, a.truncated + b.truncated,
                a.illegal + b.illegal + (a.last_initial + b.first_initial not in SOUND_NEIGHBOURS), a.first_initial, b.last_initial,
                b.first_turn if a.first_turn is None else a.first_turn, a.last_turn if b.last_turn is None else b.last_turn,
                a.n_turns + b.n_turns - (a.last_turn is not None and a.last_turn == b.first_turn), combined_cells(a.cell, b.cell))


def parsed(spans: list[Span]) -> Span:
    """The span of all ``spans``, which are neighbours: pairs first, then pairs of pairs and so on."""
    while len(spans) > 1:
        spans = [combined(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


SPAN_FIELDS = ("blank: long, duplicate: long, truncated: long, illegal: long, first_initial: string, last_initial: string, "
               "first_turn: long, last_turn: long, n_turns: long, "
               "cell: array<struct<p: int, q: int, cost: long, audit: string>>")


def packed_span(span: Span) -> dict:
    return span._asdict() | {"cell": [{"p": p, "q": q, "cost": cost, "audit": audit}
                                      for p, ends in span.cell.items() for q, (cost, audit) in ends.items()]}


def unpacked_span(row: dict) -> Span:
    cell = {}
    for entry in row["cell"]:
        cell.setdefault(entry["p"], {})[entry["q"]] = (entry["cost"], entry["audit"])
    return Span(**{name: row[name] for name in Span._fields} | {"cell": cell})


# What turns of a conversation are sorted by: those without a number come first.
ORDER = ("numbered", "number", "role", "digest")


def prepared(turns: DataFrame) -> DataFrame:
    """(id, numbered, number, role, digest, text) of every turn; equal digests mean equal role and text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return turns.select(id_or_lowest("conv_id").alias("id"), F.col("turn").isNotNull().alias("numbered"),
                        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("number"), role.alias("role"), digest.alias("digest"),
                        text.alias("text"))


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns with their fault, those equal in number, role and text as one row with the number of its copies.

    Of these copies only the first may be anything but a duplicate.
    """
    rest = F.rtrim("text", F.lit(WHITE_SPACE))
    own = F.when(rest == "", BLANK).when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    rows = turns.groupBy("id", *ORDER).agg(F.count("*").alias("copies"), F.max(own).alias("own"))
    first = (rows.groupBy("id", "digest").agg(F.min(F.struct("numbered", "number")).alias("place"))
             .select("id", "digest", "place.*", F.lit(True).alias("first")))
    return rows.join(first, ["id", "digest", "numbered", "number"], "left").withColumn(
        "fault", F.when(F.col("first").isNull() & (F.col("own") != BLANK), DUPLICATE).otherwise(F.col("own")))


def map_stream(df: DataFrame, schema: str, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], at_once: int = 512) -> DataFrame:
    """Apply ``rows`` (all record batches of a partition in, tuples out) to ``df``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*found), arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for row in rows(batches):
            found.append(row)
            if len(found) == at_once:
                yield batch(found)
                found = []
        if found:
            yield batch(found)

    return df.mapInArrow(run, schema)


def parsed_pieces(ordered: DataFrame) -> DataFrame:
    """One span per conversation and partition of ``ordered``, numbered in order."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Span]]:
        current, spans = None, []
        for batch in batches:
            for i, turn, role, copies, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if spans and i != current:
                    yield current, parsed(spans)
                    spans = []
                current = i
                spans.append(turn_span(turn, role[:1], fault))
                for _ in range(copies - 1):
                    spans.append(turn_span(turn, role[:1], fault if fault == BLANK else DUPLICATE))
                    if len(spans) >= TURNS_AT_ONCE:
                        spans = [parsed(spans)]
                if len(spans) >= TURNS_AT_ONCE:
                    spans = [parsed(spans)]
        if spans:
            yield current, parsed(spans)

    turn = F.when(F.col("numbered"), F.col("number"))
    return map_stream(ordered.select("id", turn, "role", "copies", "fault"), f"id long, piece int, span struct<{SPAN_FIELDS}>",
                      lambda batches: ((i, TaskContext.get().partitionId(), packed_span(s)) for i, s in rows(batches)))


def conversation_faults(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` holds conv_id, turn, role and text.  Returns (id, gaps, blank, duplicate, truncated,
    illegal, cost, audit), one row per conversation with turns.  Turns are taken in order of
    their number, those without one first, then by role and text.  A null role or text counts as one space,
    and turns without a conv_id form a conversation of their own (the lowest 64-bit id).  No turns give no rows.
    """
    ordered = with_faults(prepared(turns)).repartitionByRange("id", *ORDER).sortWithinPartitions("id", *ORDER)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for i, pieces in zip(batch[0].to_pylist(), batch[1]):
            span = parsed([unpacked_span(p["span"]) for p in pieces.as_py()])
            gaps = 0 if span.first_turn is None else span.last_turn - span.first_turn + 1 - span.n_turns
            cost, audit = min(span.cell[START][q] for q in COMPLETE if q in span.cell[START])
            yield i, gaps, span.blank, span.duplicate, span.truncated, span.illegal, cost, audit

    # a conversation has at most one piece per partition
    pieces = parsed_pieces(ordered).groupBy("id").agg(F.array_sort(
        F.collect_list(F.struct("piece", "span")), lambda a, b: a.piece - b.piece).alias("pieces"))
    return map_rows(pieces, "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string", rows)


def edited_turns(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The turns, sorted by conversation and place, each conversation led by a row with its audit."""
    texts = prepared(turns).withColumn("is_turn", F.lit(True))
    audits = faults.select("id", F.lit(False).alias("is_turn"), F.col("audit").alias("text"))
    return (texts.unionByName(audits, allowMissingColumns=True).repartition("id").sortWithinPartitions("id", "is_turn", *ORDER)
            .select("id", "is_turn", "role", "text"))


def repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str] | tuple[int, None, None]]:
    """(id, role, text) of the repaired turns in order; every conversation ends with a row of its id alone."""
    current, edits, state = None, iter(()), START

    def made() -> Iterator[tuple[int, str, str]]:
        """Insertions up to the next turn; leaves that turn's edit in ``edit``."""
        nonlocal state, edit
        for edit in edits:
            if edit != INSERT:
                return
            role = next_role(state)
            state = STEPS[state, role[0]]
            yield current, role, ""

    edit = None
    for batch in batches:
        for i, is_turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if not is_turn:
                if current is not None:
                    yield from made()
                    yield current, None, None
                current, edits, state = i, iter(text), START
                continue
            yield from made()
            if edit != DELETE:
                role = role if edit == KEEP else next_role(state)
                state = STEPS[state, role[0]]
                yield current, role, text
    if current is not None:
        yield from made()
        yield current, None, None


def with_repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: (id, position, role, text), positions counting from 0.

    Conversations of which nothing is left have no rows; see ``conversation_faults`` for odd input.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        position = 0
        for i, role, text in repaired_rows(batches):
            if role is None:
                position = 0
            else:
                yield i, position, role, text
                position += 1

    return map_stream(edited_turns(turns, conversation_faults(turns)), "id long, position long, role string, text string", rows)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text for every ``conv_id`` of ``conversations``."""
    faults = saved(conversation_faults(turns), "conversation-faults")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        digest, joint = hashlib.sha256(), ""
        for i, role, text in repaired_rows(batches):
            if role is None:
                yield i, digest.hexdigest()
                digest, joint = hashlib.sha256(), ""
            else:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"

    digests = map_stream(edited_turns(turns, faults), "id long, repaired_sha256 string", rows)
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (conversations.select(id_or_lowest("conv_id").alias("id")).distinct().join(faults, "id", "left").join(digests, "id", "left")
            .select(real_id(F.col("id")).alias("conv_id"), *map(count, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
