"""Repair of conversations whose turns are missing, doubled, cut off or given to the wrong speaker.

A repaired conversation has an optional system turn and then user and assistant in turn. Iterative-deepening A*
finds the cheapest edits that lead there: a depth-first search tries edits in the order of their letters and gives
up paths whose cost so far and least cost to go exceed a bound, which grows until a path fits. What a failed state
taught about its cost to go is kept in a table, so no state is searched twice for the same bound. The first path
that fits is the cheapest, and of equally cheap ones the first in the order of letters.

Conversations are searched on a few bytes a turn. Texts only stream past the edits found, so a long
conversation is never held whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.arrow import Rows
from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
_BLANK = " \t\n\x0b\x0c\r"

# What came last: nothing, a system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = ("", "", "user", "assistant")
_KEEPS = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_LEGAL = {"su", "ua", "au"}
_TO_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPORT_ARROW = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
REPAIRED = "conv_id long, position long, edit string, role string, text string"
_REPAIRED_ARROW = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_ORDER = ("conv_id", "is_turn", "turn", "role", "opening", "digest")


@dataclass(frozen=True)
class Turn:
    """What the search knows of a turn: the first letter of its role and its faults."""

    initial: str
    must_go: bool = False
    truncated: bool = False


def _least_costs(turns: list[Turn]) -> list[int]:
    """For every turn a cost that repairing it and all later ones takes at least.

    Of two neighbours that may not follow each other one has to change, or a turn has to come between them; no
    turn is counted in two such pairs.
    """
    costs, later, free = [0], "end", True
    for turn in reversed(turns):
        if turn.must_go:
            costs.append(costs[-1] + DELETE_COST)
            continue
        own = TRUNCATED_COST * turn.truncated
        fits = turn.initial == "a" if later == "end" else turn.initial + later.initial in _LEGAL
        unknown = turn.initial not in ("s", "u", "a")
        if unknown or (free and not fits):
            # Deleting a truncated turn costs little more than leaving it.
            either = turn.truncated or (not unknown and later != "end" and later.truncated)
            own += DELETE_COST - TRUNCATED_COST if either else min(INSERT_COST, REROLE_COST)
            free = False
        else:
            free = True
        costs.append(costs[-1] + own)
        later = turn
    return costs[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; ties go to the letters that sort first."""
    count, least_costs = len(turns), _least_costs(turns)
    to_go: dict[int, int] = {4 * count + last: cost for last, cost in enumerate(_TO_END)}

    def move(at: int, last: int, step: int) -> tuple[int, int, int] | None:
        """Cost and end of the edit with this number from a state, if it is allowed there."""
        if step == 1:
            return INSERT_COST, at, _NEXT[last]
        if at == count:
            return None
        turn = turns[at]
        if step == 0:
            return DELETE_COST, at + 1, last
        if turn.must_go:
            return None
        left = TRUNCATED_COST * turn.truncated
        if step == 3:
            return REROLE_COST + left, at + 1, _NEXT[last]
        kept = _KEEPS[last].get(turn.initial)
        return None if kept is None else (left, at + 1, kept)

    bound = least_costs[0]
    while count:
        # A frame is [turn, last, cost left, next edit, least cost to go that its edits showed].
        frames, path = [[0, _START, bound, 0, 1 << 60]], []
        while frames:
            frame = frames[-1]
            at, last, left, step, shown = frame
            if step == 4:
                frames.pop()
                to_go[4 * at + last] = shown
                if frames:
                    spent = frames[-1][2] - left
                    frames[-1][4] = min(frames[-1][4], spent + shown)
                    path.pop()
                continue
            frame[3] += 1
            edit = move(at, last, step)
            if edit is None:
                continue
            cost, then, role = edit
            needed = cost + to_go.get(4 * then + role, least_costs[then])
            if needed > left:
                frame[4] = min(shown, needed)
                continue
            path.append("DIKR"[step])
            if then == count and role in (_START, _ASSISTANT):
                return bound, "".join(path)
            frames.append([then, role, left - cost, 0, 1 << 60])
        bound = to_go[_START]
    return 0, ""


class _Conversation:
    """Gathers what the report says of a conversation from its turns in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[Turn] = []
        self._seen: set[bytes] = set()
        self._first = self._last = None
        self._distinct = self._illegal = 0
        self._faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, number: int | None, initial: str, blank: bool, truncated: bool, digest: bytes) -> None:
        if number is not None and number != self._last:
            self._first, self._last = number if self._first is None else self._first, number
            self._distinct += 1
        fault = "blank" if blank else "duplicate" if digest in self._seen else "truncated" if truncated else None
        self._seen.add(digest)
        if fault:
            self._faults[fault] += 1
        if self.turns:
            self._illegal += self.turns[-1].initial + initial not in _LEGAL
        self.turns.append(Turn(initial, fault in ("blank", "duplicate"), fault == "truncated"))

    def report(self) -> tuple:
        gaps = 0 if self._first is None else self._last - self._first + 1 - self._distinct
        return self.conv_id, gaps, *self._faults.values(), self._illegal, *cheapest_edits(self.turns)


def _search(batches) -> Iterator[pa.RecordBatch]:
    """One report per conversation; its rows come together and in order."""
    out, now = Rows(_REPORT_ARROW), None
    for batch in batches:
        for conv_id, is_turn, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now is not None:
                    report = now.report()
                    out.add(report, len(report[-1]))
                    if out.full():
                        yield from out.take()
                now = _Conversation(conv_id)
            if is_turn:
                now.add(*turn)
    if now is not None:
        out.add(now.report())
    yield from out.take()


def _apply(batches) -> Iterator[pa.RecordBatch]:
    """The repaired turns; every conversation begins with a row that holds its edits."""
    out, conv_id, edits, at, last, position = Rows(_REPAIRED_ARROW), None, "", 0, _START, 0

    def insertions():
        nonlocal at, last, position
        while edits[at : at + 1] == INSERT:
            last = _NEXT[last]
            out.add((conv_id, position, INSERT, _ROLES[last], ""))
            at, position = at + 1, position + 1

    for batch in batches:
        for owner, is_turn, role, text, audit in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3), batch.column(4).to_pylist()):
            if not is_turn:
                insertions()
                conv_id, edits, at, last, position = owner, audit, 0, _START, 0
                continue
            insertions()
            edit, at = edits[at], at + 1
            if edit != DELETE:
                last = _KEEPS[last][role[0]] if edit == KEEP else _NEXT[last]
                text = text.as_py()
                out.add((conv_id, position, edit, role if edit == KEEP else _ROLES[last], text), len(text))
                position += 1
            if out.full():
                yield from out.take()
    insertions()
    yield from out.take()


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """A report of every conversation (``REPORT``), and the turns of the repaired ones (``REPAIRED``).

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn`` (null first), then role and text. A
    null role or text counts as one space, and rows without a ``conv_id`` are one conversation. A turn is blank
    without any character but white space, a duplicate if role and text came before, truncated if it does not
    end with a full stop, exclamation or question mark; only its first fault counts. Blank and duplicate turns are
    deleted. ``gaps`` counts numbers missing between the first and the last turn, ``illegal`` neighbours that may
    not follow each other. Every letter of ``audit`` is an edit: D(elete), I(nsert), K(eep) or R(erole).

    Conversations in ``ids`` (``conv_id``) are reported even if they have no turn. The repaired turns of a
    conversation come together and in order, within one partition.
    """
    spark = turns.sparkSession
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    rows = rows.withColumn("opening", F.substring("text", 1, 100)).withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))
    end = F.substring(F.rtrim("text", F.lit(_BLANK)), -1, 1)
    known = rows.select(*_ORDER, (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("truncated"))
    if ids is not None:
        known = known.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("is_turn")).distinct(), allowMissingColumns=True)
    report = (
        known.repartition("conv_id").sortWithinPartitions(*_ORDER)
        .select("conv_id", "is_turn", "turn", F.substring("role", 1, 1).alias("initial"), "blank", "truncated", "digest")
        .mapInArrow(_search, REPORT)
    )
    report = materialise(report, fresh_folder(spark, "conversation-report"))
    edits = report.select("conv_id", F.lit(False).alias("is_turn"), "audit")
    repaired = (
        rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*_ORDER)
        .select("conv_id", "is_turn", "role", "text", "audit")
        .mapInArrow(_apply, REPAIRED)
    )
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of repaired turns, which come as ``repair_conversations`` gives them."""

    def digests(batches) -> Iterator[pa.RecordBatch]:
        out, now, state = Rows(pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])), None, None
        for batch in batches:
            for conv_id, position, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                if position == 0:
                    if state is not None:
                        out.add((now, state.hexdigest()))
                    now, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text.as_py()}".encode())
            if out.full():
                yield from out.take()
        if state is not None:
            out.add((now, state.hexdigest()))
        yield from out.take()

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digests, "conv_id long, sha256 string")
