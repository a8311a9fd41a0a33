"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns may be kept, given another role or deleted, and empty
turns may be inserted.  Blank turns and turns that repeat an earlier one must go; a
truncated turn costs one more if it stays.

The costs are a shortest path over four states (nothing yet, after system, after user,
after assistant).  Only a turn's role and fault matter, so equal neighbouring turns
form a run, and a run of n turns advances the costs by the n-th power of one min-plus
matrix, put together from cached squarings.  Costs are worked out from the end, then
the choices are unrolled from the front, the first letter of the alphabet on a tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.frames import saved

SPACE = " \t\n\v\f\r"
REROLE, INSERT, DELETE, TRUNCATED = 2, 2, 3, 1  # costs; keeping a turn is free
NEVER = 1 << 60
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)  # the turn that each state waits for
AT_END = (0, 2 * INSERT, INSERT, 0)  # costs of the turns still missing in each state
LEGAL = {"su", "ua", "au"}

Costs = tuple[int, int, int, int]

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
TURNS = "conv_id long, place long, edit string, role string, text string"


def step_cost(symbol: str, state: int, letter: str) -> tuple[int, int]:
    """(cost, next state) of treating one turn with an edit; ``symbol`` is role initial and fault."""
    role, fault = symbol[:-1], symbol[-1]
    if letter == "D":
        return DELETE, state
    if fault in "bd":
        return NEVER, state
    stays = TRUNCATED if fault == "t" else 0
    if letter == "R":
        return REROLE + stays, FOLLOWS[state]
    if role == "s" and state == BEGIN:
        return stays, SYSTEM
    return (stays, FOLLOWS[state]) if role == "ua"[FOLLOWS[state] - USER] else (NEVER, state)


def product(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    """The min-plus product of two matrices."""
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in range(4)) for row in a)


@cache
def power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least costs from each state to each other over 2 ** exponent equal turns, insertions before a turn included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return product(half, half)
    step = [[NEVER] * 4 for _ in range(4)]
    insert = [[0 if i == j else NEVER for j in range(4)] for i in range(4)]
    for state in range(4):
        for letter in "DKR":
            cost, after = step_cost(symbol, state, letter)
            step[state][after] = min(step[state][after], cost)
        insert[state][FOLLOWS[state]] = INSERT
    return product(product(insert, insert), step)


@cache
def before(symbol: str, exponent: int, after: Costs) -> Costs:
    """Costs to the end from in front of 2 ** exponent equal turns, given those from behind them."""
    return tuple(min(x + y for x, y in zip(row, after, strict=True)) for row in power(symbol, exponent))


def lowered(costs: Costs) -> tuple[Costs, int]:
    """Costs less their smallest, so that few different ones need caching, and that smallest."""
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def choose(symbol: str, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits at one turn, first in the alphabet on a tie, and the state they lead to."""
    left, letters = before(symbol, 0, after), ""
    while True:
        for letter in "DIKR":
            if letter == "I":
                if INSERT + left[FOLLOWS[state]] == left[state]:
                    letters, state = letters + "I", FOLLOWS[state]
                    break
                continue
            cost, following = step_cost(symbol, state, letter)
            if cost + after[following] == left[state]:
                return letters + letter, following


def unroll(symbol: str, exponent: int, after: Costs, state: int, letters: list[str]) -> int:
    """Append the edits of 2 ** exponent equal turns to ``letters``; returns the state behind them."""
    if not exponent:
        chosen, state = choose(symbol, after, state)
        letters.append(chosen)
        return state
    middle, _ = lowered(before(symbol, exponent - 1, after))
    state = unroll(symbol, exponent - 1, middle, state, letters)
    return unroll(symbol, exponent - 1, after, state, letters)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits (D, I, K, R in order) for runs of equal turns, each a symbol and a count."""
    pieces, after, total = [], AT_END, 0
    for symbol, count in reversed(runs):
        for exponent in range(count.bit_length()):
            if count >> exponent & 1:
                pieces.append((symbol, exponent, after))
                after, least = lowered(before(symbol, exponent, after))
                total += least
    letters: list[str] = []
    state = BEGIN
    for symbol, exponent, behind in reversed(pieces):
        state = unroll(symbol, exponent, behind, state, letters)
    return total + after[BEGIN], "".join(letters) + "I" * (AT_END[state] // INSERT)


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation whole in one task and in order: by turn (nulls first), then role and text."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text"
    )


def with_symbols(turns: DataFrame) -> DataFrame:
    """Each turn's role initial and first fault: b for blank, d for duplicate, t for truncated, or n.

    Repeats of a role and text are found by a digest, pre-aggregated, so that a much
    repeated turn is no burden to one task.  Copies with equal turn numbers are marked
    ``t`` or ``n`` here; they are neighbours later and told apart there.
    """
    bare = F.rtrim("text", F.lit(SPACE))
    marked = turns.withColumn("_digest", F.sha2(F.concat_ws("\0", "role", "text"), 256))
    once = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    first = marked.groupBy("conv_id", "_digest").agg(F.min(once).alias("_first"), F.count("*").alias("_copies"))
    repeated = first.filter("_copies > 1").select(F.col("conv_id").alias("_conv"), F.col("_digest").alias("_same"), "_first")
    joined = marked.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_digest") == F.col("_same")), "left")
    fault = (
        F.when(bare == "", "b")
        .when(F.coalesce(F.col("_first") != once, F.lit(False)), "d")
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t")
        .otherwise("n")
    )
    return joined.select("conv_id", "turn", "role", "text", "_digest", F.concat(F.left("role", F.lit(1)), fault).alias("_symbol"))


class Conversation:
    """What one pass over the turns of a conversation gathers: counts, and a symbol for each turn."""

    def __init__(self) -> None:
        self.turns: list[int] = [0, 0, 0]  # lowest, highest, how many different
        self.last = self.digest = None
        self.faults = dict.fromkeys("bdtn", 0)
        self.illegal, self.symbols = 0, []

    def add(self, turn: int | None, digest: str, symbol: str) -> None:
        if turn is not None and turn != self.last:
            lowest = self.turns[0] if self.turns[2] else turn
            self.turns = [lowest, turn, self.turns[2] + 1]
        if self.symbols:
            self.illegal += self.symbols[-1][:-1] + symbol[:-1] not in LEGAL
            if digest == self.digest and turn == self.last and symbol[-1] in "tn":
                symbol = symbol[:-1] + "d"
        self.last, self.digest = turn, digest
        self.faults[symbol[-1]] += 1
        self.symbols.append(symbol)

    def report(self) -> tuple:
        lowest, highest, different = self.turns
        cost, audit = cheapest_edits([(symbol, len(list(same))) for symbol, same in groupby(self.symbols)])
        gaps = highest - lowest + 1 - different if different else 0
        return gaps, *(self.faults[f] for f in "bdt"), self.illegal, cost, audit


def table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [part.split() for part in schema.split(",")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
    )


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for every conversation of a sorted partition; a turn takes a few bytes until its end."""
    current, gathered = None, None
    for batch in batches:
        reports = []
        for conv, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if gathered is None or conv != current:
                if gathered is not None:
                    reports.append((current, *gathered.report()))
                current, gathered = conv, Conversation()
            gathered.add(*turn)
        yield table(reports, REPORT)
    if gathered is not None:
        yield table([(current, *gathered.report())], REPORT)


def repair_reports(turns: DataFrame) -> DataFrame:
    """Faults, costs and edits of every conversation in ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours that may not
    follow each other, and ``audit`` has one letter for each edit: D, I, K or R for
    delete, insert, keep and new role.  Other columns are not read.  A null role or text
    counts as one space, so a null text is blank; turns without a number come first; turns
    with one number are ordered by role and text; a null conv_id is a conversation of its
    own.  An empty table gives an empty result.
    """
    symbols = in_order(with_symbols(filled(turns))).select("conv_id", "turn", "_digest", "_symbol")
    return symbols.mapInArrow(judge, REPORT)


def filled(turns: DataFrame) -> DataFrame:
    text: Column = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The repaired turns (conv_id, place, edit, role, text) of a sorted partition, batch by batch.

    The first row of each conversation carries its edits, and yields none itself but the
    insertions at the end, if nothing follows.
    """
    conv, edits, tail, at, place, state = None, "", 0, 0, 0, BEGIN
    names = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

    def insertions() -> Iterator[tuple]:
        nonlocal at, place, state
        while at < len(edits) and edits[at] == "I":
            state = FOLLOWS[state]
            yield conv, place, "I", names[state], ""
            at, place = at + 1, place + 1

    for batch in batches:
        out = []
        for next_conv, audit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if audit is not None:
                conv, edits, at, place, state = next_conv, audit, 0, 0, BEGIN
                tail = len(audit.rstrip("I"))  # insertions from here on follow the last turn
                out.append((conv, None, None, None, None))
                continue
            out.extend(insertions())
            edit, at = edits[at], at + 1
            if edit != "D":
                state = SYSTEM if edit == "K" and state == BEGIN and role[:1] == "s" else FOLLOWS[state]
                out.append((conv, place, edit, role if edit == "K" else names[state], text))
                place += 1
            if at == tail:
                out.extend(insertions())
        yield out


def _edited_rows(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of each conversation in order behind a row that carries its edits."""
    heads = reports.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    rows = heads.unionByName(filled(turns).withColumn("audit", F.lit(None).cast("string")))
    return in_order(rows.withColumn("_row", F.col("audit").isNull()), "_row").select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, reports: DataFrame | None = None) -> DataFrame:
    """The conversations of ``turns`` after their cheapest repair.

    Returns conv_id, place (from 0), edit (K, R or I), role and text.  ``reports`` may
    pass what ``repair_reports`` gave for the same turns.  Odd rows are treated as there;
    a conversation of which nothing remains has no rows.
    """
    reports = saved(repair_reports(turns), "turn-reports") if reports is None else reports

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in edited(batches):
            yield table([r for r in rows if r[1] is not None], TURNS)

    return _edited_rows(turns, reports).mapInArrow(run, TURNS)


def repaired_digests(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines.

    A conversation's texts pass through its task a batch at a time, so its length is not
    bounded by memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, conv, digest = "conv_id long, repaired_sha256 string", None, None
        for rows in edited(batches):
            done = []
            for next_conv, place, _, role, text in rows:
                if place is None:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = next_conv, hashlib.sha256()
                    continue
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield table(done, schema)
        if digest is not None:
            yield table([(conv, digest.hexdigest())], schema)

    return _edited_rows(turns, reports).mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_summary(turns: DataFrame) -> DataFrame:
    """The reports of all conversations with the digest of each repaired one."""
    reports = saved(repair_reports(turns), "turn-reports")
    digests = repaired_digests(turns, reports).withColumnRenamed("conv_id", "_conv")
    return reports.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
