"""Repair the turns of conversations with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant in turn, ending
with the assistant; or it is empty.  Each row of a damaged one is kept, given another role
or deleted, and missing turns are inserted, at the least total cost.

The edits are found by divide and conquer.  While a conversation is read, only four numbers
matter: the least cost of having arrived at its start, after a system, a user or an
assistant turn.  These four, carried forward from the start and back from the end, meet in
the middle and show where the cheapest repair crosses it; each half is then solved by
itself.  So a long conversation takes memory for its rows' marks, never for tables of
costs or for its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyline.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_FAR = 1 << 60
#: Edits that end a conversation properly, for each state that its last row can leave.
_ENDINGS = ((0, ""), (6, INSERT * 2), (3, INSERT), (0, ""))


def _after(state: int) -> int:
    """The role that an ordinary turn has after this state."""
    return ASSISTANT if state == USER else USER


def _row_edits(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of every sensible way to treat one row.

    A missing turn is inserted before the row.  Of two ways between the same states only the
    cheaper, then the first by letters, is listed.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        best[before, after] = min(best.get((before, after), (_FAR, "")), (cost, edits))

    late = TRUNCATED_COST if fault == TRUNCATED else 0
    for before in STATES:
        for state, cost, edits in ((before, 0, ""), (_after(before), COST[INSERT], INSERT)):
            offer(before, state, cost + COST[DELETE], edits + DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            turn = _after(state)
            offer(before, turn, cost + late + COST[REROLE], edits + REROLE)
            if initial == "ua"[turn == ASSISTANT]:
                offer(before, turn, cost + late, edits + KEEP)
            if initial == "s" and state == START:
                offer(before, SYSTEM, cost + late, edits + KEEP)
    return [(*states, *how) for states, how in best.items()]


#: The kinds of rows: their role's initial (- for any other role) and their fault.
_KINDS = [(initial, fault) for fault in (None, BLANK, DUPLICATE, TRUNCATED) for initial in "sua-"]
_EDITS = [_row_edits(*kind) for kind in _KINDS]
_KIND = {kind: i for i, kind in enumerate(_KINDS)}


def _forward(kinds: bytes, low: int, high: int, state: int) -> tuple[list[int], list[int]]:
    """Least costs from ``state`` through the rows to each state, and the rank of their edits.

    Ranks order the four cheapest edit lists by their letters.  None of them begins with
    another, as each ends with the edit of the same row, so ranks decide longer lists too.
    """
    costs, ranks = [_FAR] * 4, [0] * 4
    costs[state] = 0
    for kind in kinds[low:high]:
        best = [(_FAR, 0, "")] * 4
        for before, after, cost, edits in _EDITS[kind]:
            offer = (costs[before] + cost, ranks[before], edits)
            if offer < best[after]:
                best[after] = offer
        order = sorted(STATES, key=lambda s: best[s][1:])
        costs = [min(b[0], _FAR) for b in best]
        for rank, s in enumerate(order):
            ranks[s] = rank
    return costs, ranks


def _backward(kinds: bytes, low: int, high: int, state: int) -> list[int]:
    """Least costs from each state through the rows to ``state``."""
    costs = [_FAR] * 4
    costs[state] = 0
    for i in range(high - 1, low - 1, -1):
        found = [_FAR] * 4
        for before, after, cost, _ in _EDITS[kinds[i]]:
            found[before] = min(found[before], costs[after] + cost)
        costs = found
    return costs


def _crossing(costs: list[int], ranks: list[int], rest: list[int]) -> int:
    """The state where the cheapest repair crosses, of equal ones that with the first letters."""
    return min(STATES, key=lambda s: (costs[s] + rest[s], ranks[s]))


def cheapest_edits(kinds: bytes) -> Iterator[str]:
    """The edits of each row, with insertions before it; then those after the last row.

    ``kinds`` has one number for each row, from ``row_kind``.  Of equally cheap repairs the
    one whose letters come first is found.
    """

    def solve(low: int, high: int, before: int, after: int) -> Iterator[str]:
        if high - low == 1:
            yield next(e for b, a, _, e in _EDITS[kinds[low]] if (b, a) == (before, after))
            return
        middle = (low + high) // 2
        state = _crossing(*_forward(kinds, low, middle, before), _backward(kinds, middle, high, after))
        yield from solve(low, middle, before, state)
        yield from solve(middle, high, state, after)

    end = START
    if kinds:
        end = _crossing(*_forward(kinds, 0, len(kinds), START), [cost for cost, _ in _ENDINGS])
        yield from solve(0, len(kinds), START, end)
    yield _ENDINGS[end][1]


def row_kind(initial: str, fault: str | None) -> int:
    return _KIND[initial if initial and initial in "sua" else "-", fault]


def _by_conversation(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Iterator]]:
    """Runs of rows of one conversation, across batches and without gathering them."""
    return groupby(chain.from_iterable(f.itertuples(index=False) for f in frames), lambda r: r.conv)


_TRAIL = "conv string, place long, number int, edit string, new_role string, fault string"
_TRAIL_COLUMNS = ["conv", "place", "number", "edit", "new_role", "fault"]


def _edited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for conv, rows in _by_conversation(frames):
        kinds = bytes(r.kind for r in rows)
        place, state = 0, START
        for number, edits in enumerate(cheapest_edits(kinds), 1):
            initial, fault = _KINDS[kinds[number - 1]] if number <= len(kinds) else ("", None)
            for edit in edits:
                if edit != DELETE:
                    state = SYSTEM if edit == KEEP and initial == "s" else _after(state)
                role = ("assistant" if state == ASSISTANT else "user") if edit in (REROLE, INSERT) else None
                out.append((conv, place, None, edit, role, None) if edit == INSERT else (conv, place, number, edit, role, fault))
                place += 1
            if len(out) > 10_000:
                yield _frame(out)
                out = []
    yield _frame(out)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_TRAIL_COLUMNS).astype({"number": "Int32"})


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order: the repaired turns and the deleted rows.

    ``conversations`` has conv_id, turn, role and text.  Rows are taken by turn, nulls first,
    ties by role and text; a null role or text counts as empty.  A row's fault is ``blank``
    (no visible text), ``duplicate`` (role and text stood before in the conversation) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end).  Blank and duplicate rows go; a
    truncated one may stay, at a cost.

    Returns conv_id, place (from 0), edit (K keep, R another role, D delete, I insert), role
    and text (as repaired), turn, fault, and illegal: whether the row as it came may not
    follow the one before it.  Inserted turns have an empty text and no turn.  Rows without a
    conv_id form a conversation of their own.  Other columns are ignored; an empty table
    gives an empty one.
    """
    conv = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    rows = conversations.select(conv.alias("conv"), "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(in_order), F.substring("role", 1, 1))
    illegal = F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))
    # Written once, so that both uses see ties in the same order.
    numbered = stored(rows.withColumns({"number": F.row_number().over(in_order), "illegal": illegal}), "turns")

    # Texts are compared by their digests and need not be sent again.
    alone = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    marked = numbered.select(
        "conv", "number", F.substring("role", 1, 1).alias("initial"), alone.alias("alone"),
        F.sha2(F.concat_ws(" ", F.length("role"), "role", "text"), 256).alias("said"),
    )
    said_before = F.row_number().over(Window.partitionBy("conv", "said").orderBy("number")) > 1
    marked = marked.withColumn("fault", F.when(F.col("alone") == BLANK, BLANK).when(said_before, DUPLICATE).otherwise(F.col("alone")))
    kinds = F.create_map(*(F.lit(x) for (initial, fault), kind in _KIND.items() for x in (initial + (fault or ""), kind)))
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    marked = marked.select("conv", "number", kinds[F.concat(initial, F.coalesce("fault", F.lit("")))].alias("kind"))

    edits = marked.repartition("conv").sortWithinPartitions("conv", "number").mapInPandas(_edited, _TRAIL)
    of_row = numbered.withColumnRenamed("conv", "of_conv").withColumnRenamed("number", "of_number")
    id_type = conversations.schema["conv_id"].dataType
    return edits.join(of_row, (F.col("conv") == F.col("of_conv")) & (F.col("number") == F.col("of_number")), "left").select(
        F.when(F.col("conv") != "", F.substring("conv", 2, 1 << 30)).cast(id_type).alias("conv_id"),
        "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "turn", "fault", F.coalesce("illegal", F.lit(False)).alias("illegal"),
    )


_REPORT = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _reported(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _REPORT.split(", ")]
    out = []
    for conv, rows in _by_conversation(frames):
        faults, turns, first, last = {None: 0, BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, None, None
        illegal = cost = 0
        audit, repaired, joint = [], hashlib.sha256(), ""
        for r in rows:
            fault = r.fault if isinstance(r.fault, str) else None
            faults[fault] += 1
            illegal += r.illegal
            cost += COST[r.edit] + (TRUNCATED_COST if fault == TRUNCATED and r.edit != DELETE else 0)
            audit.append(r.edit)
            if r.has_turn and r.turn != last:  # rows come by turn
                turns, first, last = turns + 1, r.turn if first is None else first, r.turn
            if r.edit != DELETE:
                repaired.update(f"{joint}{r.role}:{r.text}".encode())
                joint = "\n"
        gaps = last - first + 1 - turns if turns else 0
        out.append((conv, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), repaired.hexdigest()))
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=columns)
            out = []
    yield pd.DataFrame(out, columns=columns)


def repair_report(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong, and the repair as letters and a digest.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` the rows with that fault; ``illegal`` the neighbours whose
    roles may not follow each other; ``cost`` is that of the edits, ``audit`` their letters,
    ``repaired_sha256`` the digest of the repaired turns, ``role:text`` each, joined by line
    breaks.  ``expected`` has the conv_ids to report even if no row of theirs is left.
    """
    edits = repair_conversations(conversations)
    conv = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    rows = edits.select(
        conv.alias("conv"), "place", "edit", "role", "text", "fault", "illegal",
        F.col("turn").isNotNull().alias("has_turn"), F.coalesce("turn", F.lit(0)).alias("turn"),
    )
    found = rows.repartition("conv").sortWithinPartitions("conv", "place").mapInPandas(_reported, _REPORT)
    if expected is not None:
        none = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        found = expected.select(conv.alias("conv")).distinct().join(found, "conv", "left").fillna(none)
    id_type = conversations.schema["conv_id"].dataType
    conv_id = F.when(F.col("conv") != "", F.substring("conv", 2, 1 << 30)).cast(id_type)
    return found.select(conv_id.alias("conv_id"), *found.columns[1:])
