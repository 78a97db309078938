"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of user
and assistant messages. A Viterbi search reads each conversation in order and keeps the
cheapest edits that lead to each state. Their steps form a tree of back pointers that
counts its references. As soon as all states still in the race share an ancestor, the
edits up to it are certain and leave memory, so only the undecided end of a conversation
is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from io import StringIO
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WHITE = " \t\n\v\f\r"
#: Nothing yet, after the system message, after a user message, after a pair.
_START, _SYSTEM, _USER, _PAIR = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_PAIR, "u"): _USER, (_USER, "a"): _PAIR}
_ROLES = {"u": "user", "a": "assistant"}
_FLUSH_CHARS, _FLUSH_ROWS = 1 << 20, 5000


class Costs(NamedTuple):
    """What an edit costs; keeping a message is free, but a truncated one that stays costs extra."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Message(NamedTuple):
    turn: Any
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One step: 'keep', 'rerole', 'delete' or 'insert', the message it is about and the role it leaves."""

    kind: str
    message: Message | None
    role: str | None
    cost: int


class _Step:
    """A node of the back pointer tree."""

    __slots__ = ("children", "depth", "edit", "parent", "state_refs")

    def __init__(self, parent: _Step | None, edit: Edit | None):
        self.parent, self.edit = parent, edit
        self.depth = parent.depth + 1 if parent else 0
        self.children: dict[int, _Step] = {}
        self.state_refs = 0
        if parent:
            parent.children[id(self)] = self


class _Option(NamedTuple):
    cost: int
    after: _Step
    edit: Edit


def _letters(option: _Option, other: _Option) -> list[str]:
    """Initials of the option's edits after the last step that it shares with the other."""
    letters, a, b = [option.edit.kind], option.after, other.after
    while a is not b:
        if a.depth >= b.depth:
            letters.append(a.edit.kind)
            a = a.parent
        else:
            b = b.parent
    return letters[::-1]


def _better(option: _Option, other: _Option | None) -> bool:
    """Cheaper, or as cheap with the smaller sequence of initials.

    The initials of the four kinds differ, so their names compare alike.
    """
    if other is None or option.cost != other.cost:
        return other is None or option.cost < other.cost
    return _letters(option, other) < _letters(other, option)


def _reached(state: tuple[int, _Step] | None) -> _Option | None:
    """A state's last step as an option again; None for a state that isn't reached."""
    return _Option(state[0], state[1].parent, state[1].edit) if state else None


class Repair:
    """The search over one conversation: `add` its messages in order, then `finish`.

    Both return the edits that have become certain, in order.
    """

    def __init__(self, costs: Costs = Costs()):
        self._costs = costs
        self._root = _Step(None, None)
        self._root.state_refs = 1
        self._states: dict[int, tuple[int, _Step]] = {_START: (0, self._root)}
        self._insert()

    def add(self, message: Message) -> list[Edit]:
        best: dict[int, _Option] = {}

        def offer(state: int, before: tuple[int, _Step], edit: Edit) -> None:
            option = _Option(before[0] + edit.cost, before[1], edit)
            if _better(option, best.get(state)):
                best[state] = option

        more = self._costs.truncated if message.fault == "truncated" else 0
        own = message.role[:1]
        for state, before in self._states.items():
            offer(state, before, Edit("delete", message, None, self._costs.delete))
            if message.fault in ("blank", "duplicate"):
                continue
            if (state, own) in _NEXT:
                offer(_NEXT[state, own], before, Edit("keep", message, message.role, more))
            for initial, role in _ROLES.items():
                if (state, initial) in _NEXT:
                    offer(_NEXT[state, initial], before, Edit("rerole", message, role, self._costs.rerole + more))
        states = {state: (o.cost, _Step(o.after, o.edit)) for state, o in best.items()}
        self._hold(states)
        self._insert()
        return self._certain()

    def finish(self) -> list[Edit]:
        last = self._states[_PAIR]
        start = self._states.get(_START)
        # Nothing at all was added if the start has no step before it.
        if start and (start[1].edit is None or _better(_reached(start), _reached(last))):
            last = start
        self._hold({_PAIR: last})
        return self._certain()

    def _insert(self) -> None:
        """Reach states more cheaply by inserting empty messages; two lead everywhere."""
        for _ in range(2):
            best: dict[int, _Option] = {}
            for state, before in self._states.items():
                for initial, role in _ROLES.items():
                    to = _NEXT.get((state, initial))
                    if to is None:
                        continue
                    option = _Option(before[0] + self._costs.insert, before[1], Edit("insert", None, role, self._costs.insert))
                    if _better(option, best.get(to) or _reached(self._states.get(to))):
                        best[to] = option
            self._hold(self._states | {state: (o.cost, _Step(o.after, o.edit)) for state, o in best.items()})
        # After a pair, any rest of a conversation can follow that could follow the start or the
        # system message, but for a system message, which would have to go.
        pair = self._states[_PAIR][0]
        spare = {_START: self._costs.delete, _SYSTEM: 0}
        self._hold({s: v for s, v in self._states.items() if s not in spare or v[0] <= pair + spare[s]})

    def _hold(self, states: dict[int, tuple[int, _Step]]) -> None:
        """Let the states refer to new steps and free those that none leads to any more."""
        for _, step in states.values():
            step.state_refs += 1
        before, self._states = self._states, states
        for _, step in before.values():
            step.state_refs -= 1
            while step is not self._root and not step.state_refs and not step.children:
                step.parent.children.pop(id(step), None)
                step = step.parent

    def _certain(self) -> list[Edit]:
        edits = []
        while len(self._root.children) == 1 and not self._root.state_refs:
            (self._root,) = self._root.children.values()
            self._root.parent = None
            edits.append(self._root.edit)
        return edits


def find_fault(text: str, repeated: bool) -> str | None:
    """First fault of a message: 'blank', 'duplicate' or 'truncated' (no '.', '!' or '?' at its end)."""
    words = text.strip(_WHITE)
    if not words:
        return "blank"
    if repeated:
        return "duplicate"
    return None if words[-1] in ".!?" else "truncated"


def repaired_conversations(messages: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row each, in order.

    `messages` needs conv_id, turn, role and text; the order is that of `turn` (NULL
    first), then role and text. Only the first letter of a role counts: s, u or a. A blank
    message and one whose role and text occur earlier in its conversation must go. Of equally
    cheap repairs, the one with the smallest sequence of initials (D, I, K, R) is taken.

    Returns conv_id, step (from 0), turn, role, text, fault, edit ('keep', 'rerole', 'delete',
    'insert'), new_role (NULL if deleted) and cost. Messages left out of the repaired conversation have the
    edit 'delete'; inserted ones have a NULL turn and role and an empty text. NULL roles and texts
    count as empty. Rows with a NULL conv_id are one conversation. An empty table gives an empty one.

    The rows of one conversation pass through one task as a stream.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = messages.select("conv_id", "turn", text("role"), text("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = (
        rows.withColumn("repeated", F.row_number().over(earlier) > 1).repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
    )
    schema = rows.select(
        "conv_id", F.lit(0).cast("bigint").alias("step"), "turn", "role", "text", F.lit("").alias("fault"),
        F.lit("").alias("edit"), F.lit("").alias("new_role"), F.lit(0).cast("bigint").alias("cost"),
    ).schema
    for field in schema:
        field.nullable = True

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        held, step, conversation, search, kinds = 0, 0, None, None, None

        def take(edits: list[Edit]) -> None:
            nonlocal held, step
            for kind, message, role, cost in edits:
                turn, own, text, fault = message or (None, None, "", None)
                out.append((conversation, step, turn, own, text, fault, kind, role, cost))
                held += len(text)
                step += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], schema.names)

        for batch in batches:
            own = {f.name: f.type for f in batch.schema}
            kinds = [own["conv_id"], pa.int64(), own["turn"], *[pa.string()] * 5, pa.int64()]
            for conv, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if search is None or conv != conversation:
                    if search:
                        take(search.finish())
                    conversation, step, search = conv, 0, Repair(costs)
                take(search.add(Message(turn, role, text, find_fault(text, repeated))))
                if len(out) >= _FLUSH_ROWS or held >= _FLUSH_CHARS:
                    yield flush()
                    out.clear()
                    held = 0
        if search:
            take(search.finish())
            if out:
                yield flush()

    return rows.mapInArrow(repair, schema)


class _Totals:
    """Running report of one conversation."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = self.left = 0
        self.audit, self.sha = StringIO(), hashlib.sha256()

    def add(self, turn: Any, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None, cost: int) -> None:
        self.audit.write(edit[0].upper())
        self.cost += cost
        if fault:
            self.counts[fault] += 1
        if edit != "insert":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = role[:1]
        if new_role is not None:
            self.sha.update(f"{chr(10) if self.left else ''}{new_role}:{text}".encode())
            self.left += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.counts.values(), self.illegal, self.cost, self.audit.getvalue(), self.sha.hexdigest())


_REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that `repaired_conversations` returns.

    `repaired` is its result with the rows in the order given. gaps counts the turns missing
    between the first and the last; blank, duplicate and truncated the faulty messages; illegal
    the neighbours whose roles can't follow each other. cost and audit (the edits' initials)
    describe the repair, repaired_sha256 the 'role:text' lines it leaves.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, totals, known = None, None, None

        def result(rows: Iterable[tuple]) -> pa.RecordBatch:
            kinds = [known, *[pa.int64()] * 6, pa.string(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", *(c.split()[0] for c in _REPORT.split(", "))])

        for batch in batches:
            known, done = batch.schema.field("conv_id").type, []
            columns = ("conv_id", "step", "turn", "role", "text", "fault", "edit", "new_role", "cost")
            for conv, step, *rest in zip(*(batch[c].to_pylist() for c in columns), strict=True):
                if totals is None or step == 0:
                    if totals:
                        done.append((conversation, *totals.row()))
                    conversation, totals = conv, _Totals()
                totals.add(*rest)
            if done:
                yield result(done)
        if totals:
            yield result([(conversation, *totals.row())])

    return repaired.mapInArrow(report, f"conv_id {kind}, {_REPORT}")
