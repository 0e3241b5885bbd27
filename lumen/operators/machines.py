"""Any finite state machine per key, also one whose next state depends on the current one.

A machine is a start state and a table of transitions: ``{(state, action): next state}``.  An event
is then a map from states to states, and so is a stretch of events: its maps, composed.  A key's
events are cut into blocks of ``BLOCK``; the blocks' maps give the state at each block's start, and
each block is then walked from there.  The blocks are themselves a sequence of maps, which is cut
and walked in the same way, ``LEVELS`` deep, so no task meets more than a block of a busy key.  All
levels are one plan: Spark shuffles the events into blocks once, to compose them and to walk them.

States are written as single characters and maps as strings, one character for each state, which
SQL's ``translate`` applies and composes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
LEVELS = 3  #: the last one takes a key's rest whole, which is a row for each million events
_FIRST = 0x21  #: the character of the first state


class Machine:
    """A machine given as a table; ``start`` is the state of a key before its first event."""

    def __init__(self, transitions: Mapping[tuple[str, str], str], start: str):
        self.start, self.transitions = start, dict(transitions)
        self.states = sorted({start, *(s for s, _ in transitions), *transitions.values()})
        self.actions = sorted({a for _, a in transitions})
        missing = [(s, a) for s in self.states for a in self.actions if (s, a) not in self.transitions]
        if missing or not self.actions:
            raise ValueError(f"transitions missing for {missing[:5] or 'all actions'}")
        if len(self.states) > 10_000:
            raise ValueError("a machine has at most 10,000 states")

    def code(self, state: str) -> str:
        return chr(_FIRST + self.states.index(state))

    @property
    def codes(self) -> str:
        return "".join(map(self.code, self.states))

    def name(self, code: Column) -> Column:
        """The state that a character stands for."""
        return F.element_at(F.array(*map(F.lit, self.states)), F.ascii(code) - _FIRST + 1)

    def effect(self, action: Column) -> Column:
        """What an action does to each state, as a map; null for an action that the machine lacks."""
        effects = [F.lit("".join(self.code(self.transitions[s, a]) for s in self.states)) for a in self.actions]
        return F.element_at(F.map_from_arrays(F.array(*map(F.lit, self.actions)), F.array(*effects)), action)


def _apply(effect: Column, states: Column, machine: Machine) -> Column:
    """What ``effect`` makes of each of the states; applied to a map, it follows that map."""
    return F.call_function("translate", states, F.lit(machine.codes), effect)


def _walk(rows: DataFrame, key: str, machine: Machine, levels: int = LEVELS) -> DataFrame:
    """Add ``before`` and ``after``, the states around each row, by character.

    ``rows`` has the key, ``place`` (from 0 within the key, without gaps) and the row's ``effect``.
    """
    others = [c for c in rows.columns if c != key]
    block = F.expr(f"place div {BLOCK}") if levels > 1 else F.lit(0)
    blocks = rows.groupBy(key, block.alias("block"))
    blocks = blocks.agg(F.array_sort(F.collect_list(F.struct("place", *[c for c in others if c != "place"]))).alias("rows"))
    entered = F.lit(machine.code(machine.start))
    if levels > 1:
        composed = F.aggregate("rows", F.lit(machine.codes), lambda done, r: _apply(r["effect"], done, machine))
        full = blocks.where(F.size("rows") == BLOCK).select(key, F.col("block").alias("place"), composed.alias("effect"))
        starts = _walk(full, key, machine, levels - 1).select(key, (F.col("place") + 1).alias("block"), F.col("after").alias("entered"))
        blocks = blocks.join(starts, [key, "block"], "left")
        entered = F.coalesce("entered", entered)
    path = F.aggregate("rows", entered, lambda done, r: F.concat(done, _apply(r["effect"], F.right(done, F.lit(1)), machine)))
    walked = blocks.select(key, "rows", F.split(path, "").alias("path"))
    around = F.transform("rows", lambda r, i: F.struct(*[r[c].alias(c) for c in others], F.get("path", i).alias("before"), F.get("path", i + 1).alias("after")))
    return walked.select(key, F.inline(around))


def run_machine(events: DataFrame, key: str, place: Column, action: Column, machine: Machine) -> DataFrame:
    """Add ``prev_state``, ``state`` and ``changed`` to the events of each key.

    ``place`` numbers a key's events in order, from 0 and without gaps (``keyed.running_position``
    less 1).  Each event's action must be one of the machine's.
    """
    rows = events.select(key, F.struct(*[c for c in events.columns if c != key]).alias("event"), place.cast("long").alias("place"), machine.effect(action).alias("effect"))
    walked = _walk(rows, key, machine).select(key, "event.*", machine.name(F.col("before")).alias("prev_state"), machine.name(F.col("after")).alias("state"))
    return walked.withColumn("changed", F.col("state") != F.col("prev_state"))
