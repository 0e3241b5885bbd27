"""The light state machine as column expressions.

A light is ON, OFF or UNKNOWN (no command seen yet).  TURN_ON always leads to
ON and TURN_OFF always leads to OFF; a command that leaves the state as it was
is redundant but still counted.  Because the next state depends on the action
alone, a per-light trace needs only the previous row's state (a ``lag``), never
a sequential fold, which is what lets the keyed operators split a light's
history across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_ON = "TURN_ON"
TURN_OFF = "TURN_OFF"
ACTIONS = (TURN_ON, TURN_OFF)

ON = "ON"
OFF = "OFF"
UNKNOWN = "UNKNOWN"
STORED_STATES = (ON, OFF)

# Transition table: (current state, action) -> next state.
TRANSITIONS = {
    (UNKNOWN, TURN_ON): ON,
    (OFF, TURN_ON): ON,
    (ON, TURN_ON): ON,
    (UNKNOWN, TURN_OFF): OFF,
    (ON, TURN_OFF): OFF,
    (OFF, TURN_OFF): OFF,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_action(action: Column | str) -> Column:
    """True when the action is exactly one of the two commands (case and blanks matter)."""
    return _col(action).isin(*ACTIONS)


def known_state(state: Column | str) -> Column:
    """A stored state read back: exactly ON or OFF, anything else (null included) is UNKNOWN."""
    s = _col(state)
    return F.when(s.isin(*STORED_STATES), s).otherwise(F.lit(UNKNOWN))


def next_state(current: Column | str, action: Column | str) -> Column:
    """Apply one transition, generated from ``TRANSITIONS``; null for an unknown action."""
    cur, act = known_state(current), _col(action)
    expr = None
    for (frm, on_action), to in TRANSITIONS.items():
        cond = (cur == F.lit(frm)) & (act == F.lit(on_action))
        expr = F.when(cond, F.lit(to)) if expr is None else expr.when(cond, F.lit(to))
    return expr


def state_after(action: Column | str) -> Column:
    """State after a command; it does not depend on the state before it."""
    act = _col(action)
    return F.when(act == F.lit(TURN_ON), F.lit(ON)).when(act == F.lit(TURN_OFF), F.lit(OFF))


def is_on(action: Column | str) -> Column:
    """1 for TURN_ON, 0 for TURN_OFF: a fixed-width code that hash aggregation can carry."""
    return F.when(_col(action) == F.lit(TURN_ON), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def state_from_code(code: Column | str) -> Column:
    """Inverse of ``is_on``; null code stays null."""
    c = _col(code)
    return F.when(c == 1, F.lit(ON)).when(c == 0, F.lit(OFF))
