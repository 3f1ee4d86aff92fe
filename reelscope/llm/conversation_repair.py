"""Repair the turn structure of chat conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Turns can be kept, given the other
role, deleted or inserted; blank and repeated turns must be deleted.  Of equally
cheap repairs the one whose edits, written as initials in order, come first in
ASCII order is chosen.

The search is a Viterbi pass over the turns with one survivor per state of the
conversation (nothing yet, system turn, user turn, complete pair).  Survivors
share a tree of back-pointers with reference counts.  Once only one node of the
oldest turn is still referenced, all survivors agree on it, so its edit is final
and its turn leaves memory.  Survivors also carry their rank in ASCII order.  It
follows from their whole unresolved edits, and so do later ties, without
walking back along them.

A conversation is read as a stream of turns by one task, since its result is one
text in order; only turns whose edit is open are held.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# A kept or re-roled turn that breaks off costs this much more.
BROKEN_OFF = 1
# From any state, the later edits of any other can be followed for at most this much more: four for inserting a pair
# after a system turn, three for deleting a system turn that only an empty conversation could keep.
LEEWAY = 7
# States after an edit: nothing yet, a system turn, a user turn waiting for its answer, a complete pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
WHITE = " \t\n\x0b\x0c\r"
EDITS_SCHEMA = "conv_id long, step long, edit string, cost int, fault string, turn long, given_role string, role string, text string"
_ROWS = 2_000


def _answered(state: int) -> int:
    """The state after the turn that a user or assistant is due to take."""
    return PAIR if state == USER else USER


def _after(state: int, edit: str, initial: str) -> int | None:
    """The state after an edit, or None where it would break the structure."""
    if edit == DELETE:
        return state
    if edit != KEEP:
        return _answered(state)
    if initial == "s":
        return SYSTEM if state == EMPTY else None
    return _answered(state) if initial == ("a" if state == USER else "u") else None


def _moves(initial: str, must_go: bool, broken: bool) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of every way to take one turn, with up to two insertions before it."""
    found = []
    for state in range(4):
        at, edits, cost = state, "", 0
        for _ in range(3):
            for edit in (DELETE,) if must_go else (KEEP, REROLE, DELETE):
                to = _after(at, edit, initial)
                if to is not None:
                    found.append((state, to, cost + COST[edit] + (BROKEN_OFF if broken and edit != DELETE else 0), edits + edit))
            at, edits, cost = _answered(at), edits + INSERT, cost + COST[INSERT]
    return found


class Survivors:
    """The best way to each state so far, and the edits that are not final yet."""

    _steps: dict[tuple, tuple] = {}

    def __init__(self) -> None:
        self.standing = ((EMPTY, 0, 0),)  # (state, cost above the least, rank in ASCII order)
        self.nodes = {EMPTY: None}  # state -> [parent, edits, references]
        self.open: deque[tuple[object, list[list]]] = deque()  # per unresolved turn: the turn and its nodes

    @classmethod
    def _step(cls, standing: tuple, kind: tuple) -> tuple:
        """The next survivors and, for each, the state it came from and its new edits.

        Only cost differences and ranks matter, so few distinct steps exist; each is worked out once.
        """
        key = standing, kind
        if key not in cls._steps:
            have, best = {state: (cost, rank) for state, cost, rank in standing}, {}
            for before, to, cost, edits in _moves(*kind):
                if before in have:
                    way = (have[before][0] + cost, have[before][1], edits, before)
                    best[to] = min(way, best.get(to, way))
            least = min(way[0] for way in best.values())
            best = {to: way for to, way in best.items() if way[0] <= least + LEEWAY}
            # All these edits end with a turn taken, so none continues another and ranks decide later ties.
            ranks = {to: k for k, to in enumerate(sorted(best, key=lambda to: best[to][1:3]))}
            cls._steps[key] = (tuple((to, best[to][0] - least, ranks[to]) for to in sorted(best)),
                               tuple((to, best[to][3], best[to][2]) for to in sorted(best)))
        return cls._steps[key]

    @staticmethod
    def _release(node: list | None) -> None:
        while node is not None:
            node[2] -= 1
            if node[2]:
                return
            node = node[0]

    def take(self, turn: object, kind: tuple[str, bool, bool]) -> Iterator[tuple[object, str]]:
        """Add a turn; gives the (turn, edits) that have become final."""
        self.standing, links = self._step(self.standing, kind)
        old, self.nodes = self.nodes, {}
        for to, before, edits in links:
            parent = old[before]
            if parent is not None:
                parent[2] += 1
            self.nodes[to] = [parent, edits, 1]
        for node in old.values():
            self._release(node)
        self.open.append((turn, list(self.nodes.values())))
        yield from self._final(keep=1)

    def _final(self, keep: int) -> Iterator[tuple[object, str]]:
        while len(self.open) > keep:
            used = [node for node in self.open[0][1] if node[2]]
            if len(used) > 1:
                self.open[0] = (self.open[0][0], used)
                return
            used[0][0] = None  # nothing before a final edit is needed
            yield self.open.popleft()[0], used[0][1]

    def finish(self) -> Iterator[tuple[object, str]]:
        """Choose the best complete conversation; gives the remaining (turn, edits), closing insertions with turn None."""
        ways = []
        for state, cost, rank in self.standing:
            extra = 0 if state in (EMPTY, PAIR) else 1 if state == USER else 2
            ways.append((cost + extra * COST[INSERT], rank, INSERT * extra, state))
        *_, closing, best = min(ways)
        for state, node in self.nodes.items():
            if state != best:
                self._release(node)
        yield from self._final(keep=0)
        if closing:
            yield None, closing


def _repair(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edit rows (after the conversation's id) of one conversation's (turn, role, text, fault) in order."""
    search, state, step = Survivors(), EMPTY, 0

    def rows(final: Iterator[tuple]) -> Iterator[tuple]:
        nonlocal state, step
        for given, edits in final:
            for edit in edits:
                turn, role, text, fault = (None, None, "", None) if edit == INSERT else given
                state = _after(state, edit, (role or "")[:1])
                new_role = {DELETE: None, KEEP: role}.get(edit, "user" if state == USER else "assistant")
                cost = COST[edit] + (BROKEN_OFF if fault == "truncated" and edit != DELETE else 0)
                yield step, edit, cost, fault, turn, role, new_role, None if edit == DELETE else text
                step += 1
    for given in turns:
        initial, fault = given[1][:1], given[3]
        yield from rows(search.take(given, (initial if initial in ("s", "u", "a") else "", fault in ("blank", "duplicate"), fault == "truncated")))
    yield from rows(search.finish())


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """(first column, iterator over the other columns' rows) per run of equal first columns; read each run to its end."""
    rows = (r for b in batches for at in range(0, b.num_rows, _ROWS) for r in zip(*(c.to_pylist() for c in b.slice(at, _ROWS).columns)))
    ahead = next(rows, None)

    def run(key):
        nonlocal ahead
        while ahead is not None and ahead[0] == key:
            yield ahead[1:]
            ahead = next(rows, None)
    while ahead is not None:
        yield ahead[0], run(ahead[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, number = pa.string(), pa.int64()
    kinds = [number, number, text, pa.int32(), text, number, text, text, text]
    names = [part.split()[0] for part in EDITS_SCHEMA.split(", ")]
    yield from _batches(((conv, *row) for conv, turns in _grouped(batches) for row in _repair(turns)), pa.schema(list(zip(names, kinds))))


def mark_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first ``fault`` of each turn that has one.

    blank: no character but white space; duplicate: an earlier turn of the
    conversation has the same role and text; truncated: the last character is
    no full stop, exclamation or question mark.  Turns are in order of ``turn``
    (missing ones first), then role and text.  A missing role or text is an empty one.
    """
    given = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Dealt once by conversation; both orders below are sorts inside these partitions.
    dealt = given.repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    last = F.substring(F.rtrim(F.col("text"), F.lit(WHITE)), -1, 1)
    fault = F.when(last == "", "blank").when(copy > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return dealt.withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order of ``step`` within it.

    ``edit`` is K (kept), R (given the other role), D (deleted) or I (inserted,
    with empty text).  ``role`` and ``text`` are those of the repaired turn, null
    where it is deleted; ``given_role`` and ``turn`` those it had, null where it is
    inserted.  See :func:`mark_faults` for faults, the order of turns and missing
    values.  Turns without a ``conv_id`` form one conversation.
    """
    ordered = mark_faults(turns).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(_repair_all, EDITS_SCHEMA)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows():
        for conv, edits in _grouped(batches):
            audit, faults, digest = [], Counter(), sha256()
            least = most = before = None
            cost = distinct = illegal = written = 0
            for _, edit, price, fault, turn, given_role, role, text in edits:
                audit.append(edit)
                cost += price
                faults[fault] += 1
                if edit != INSERT:
                    initial = given_role[:1]
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if turn is not None:
                        distinct += turn != most
                        least, most = turn if least is None else least, turn
                if edit != DELETE:
                    digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                    written += 1
            gaps = 0 if most is None else most - least + 1 - distinct
            yield (conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest())
    yield from _batches(rows(), schema)


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbouring turns whose roles may not follow each other,
    ``audit`` has the edits' initials, and ``repaired_sha256`` hashes the repaired
    ``role:text`` lines.
    """
    # Edits come in order from the same partitions, so they are summed up without another shuffle.
    return repair_conversations(turns).mapInArrow(
        _summarise, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
