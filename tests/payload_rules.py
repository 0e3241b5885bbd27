"""A plain-Python statement of the payload rules, used to check the Spark decoder.

It is a brute-force restatement for tests only: each payload is decoded on its
own with Python's json module.
"""

from __future__ import annotations

import json

KNOWN = ("lightId", "action")
ACTIONS = ("TURN_ON", "TURN_OFF")
ORDINALS = {0: "TURN_ON", 1: "TURN_OFF"}


class _Reject(Exception):
    pass


class _Number(str):
    """A number's text as written."""


class _Whole(_Number):
    pass


def _no_constants(name):
    raise _Reject(name)


_DECODER = json.JSONDecoder(
    object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_no_constants, parse_int=_Whole, parse_float=_Number
)


def decode(value: bytes | None) -> tuple[str | None, str | None, str | None]:
    """(error, light_id, action) for one payload."""
    if value is None or len(value) == 0:
        return "empty", None, None
    text = bytes(value).decode("utf-8", errors="replace")
    i = 0
    while i < len(text) and text[i] in " \t\n\r":
        i += 1
    try:
        obj, _ = _DECODER.raw_decode(text, i)
    except (ValueError, _Reject):
        return "malformed", None, None
    if not (isinstance(obj, tuple) and obj[0] == "obj"):
        return "malformed", None, None
    pairs = obj[1]
    if any(k not in KNOWN for k, _ in pairs):
        return "unknown_field", None, None
    fields = dict(pairs)
    light = fields.get("lightId", "")
    action = fields.get("action", "TURN_ON")
    if ("lightId" in fields and light is None) or ("action" in fields and action is None):
        return "null_field", None, None
    if isinstance(light, (tuple, list)):
        return "bad_light_id", None, None
    if isinstance(action, _Whole) and int(action) in ORDINALS:
        act = ORDINALS[int(action)]
    elif isinstance(action, str) and action in ACTIONS:
        act = action
    else:
        return "bad_action", None, None
    if isinstance(light, bool):
        light = "true" if light else "false"
    return None, str(light), act
