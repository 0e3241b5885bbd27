"""JSON message payloads as column expressions: decode, validate, encode.

A payload is the UTF-8 text of one JSON object ``{"lightId": ..., "action": ...}``.
Decoding is strict about what it accepts and fills defaults for what is absent:

* the value must start (after blanks) with one complete, double-quoted JSON
  object; text after that object is ignored;
* the only keys are exactly ``lightId`` and ``action``; a repeated key keeps its
  last value;
* ``lightId``: absent gives ``""``; a string gives its unescaped text (no trimming
  or normalisation); a number its text as written; ``true`` / ``false`` that word;
* ``action``: absent gives ``TURN_ON``; the exact strings ``TURN_ON`` /
  ``TURN_OFF``; the ordinals ``0`` (TURN_ON) and ``1`` (TURN_OFF).

Everything else is invalid, and ``payload_error`` names the first rule broken.

The check runs JVM-side with no Python: ``from_json`` into a struct of two
``variant`` fields keeps the last value of a repeated key, tells an explicit
``null`` (a variant null) from an absent key (a SQL null), keeps each value's
JSON type (``schema_of_variant``) and reports text that is not one complete
object in its corrupt-record field; the same text read as a map lists every
top-level key, so unknown keys show.  Both ignore text after the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.functions import fsm

LIGHT_ID_FIELD = "lightId"
ACTION_FIELD = "action"
KNOWN_FIELDS = (LIGHT_ID_FIELD, ACTION_FIELD)

# Validation outcomes, in the order they are checked.
EMPTY = "empty"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
NULL_FIELD = "null_field"
BAD_LIGHT_ID = "bad_light_id"
BAD_ACTION = "bad_action"
ERROR_CODES = (EMPTY, MALFORMED, UNKNOWN_FIELD, NULL_FIELD, BAD_LIGHT_ID, BAD_ACTION)
OK = "ok"

# Defaults for absent fields.
DEFAULT_LIGHT_ID = ""
DEFAULT_ACTION = fsm.TURN_ON

# Ordinal encodings of the actions.
ACTION_ORDINALS = {0: fsm.TURN_ON, 1: fsm.TURN_OFF}

# Strict JSON: no single quotes, comments, unquoted names, NaN, or leading zeros.
PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    # numbers and texts of any length; nesting deeper than the parser's 1,000 levels is malformed
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The compact form most producers write: {"lightId":"<text without quote, backslash or
# control characters>","action":"TURN_ON" or "TURN_OFF"} at the very start of the value.
# Such a payload is valid and decodes to exactly the captured id and action, so it can
# skip the JSON parser; anything else takes the full path.
COMPACT_PATTERN = r'^\{"lightId":"([^"\\\x00-\x1f]*)","action":"(TURN_ON|TURN_OFF)"\}'


def _text(value: Column) -> Column:
    return value.cast("string")


def parse_fields(value: Column | str) -> Column:
    """Struct ``(lightId variant, action variant, _corrupt string)`` of the payload's object.

    A repeated key keeps its last value.  ``_corrupt`` holds the text when the
    strict parser finds no complete object at the start; the whole struct is null
    for blank text.
    """
    return F.from_json(
        _text(_col(value)), f"{LIGHT_ID_FIELD} variant, {ACTION_FIELD} variant, _corrupt string", PARSE_OPTIONS
    )


def is_malformed(fields: Column) -> Column:
    return fields.isNull() | fields.getField("_corrupt").isNotNull()


def top_level_keys(value: Column | str) -> Column:
    """Keys of the payload's top-level object in the order written, repeats included; null without an object."""
    return F.map_keys(F.from_json(_text(_col(value)), "map<string,variant>", PARSE_OPTIONS))


def _error_from(value: Column, malformed: Column, keys: Column, light: Column, action: Column, light_type: Column,
                action_type: Column, action_text: Column) -> Column:
    unknown_key = F.exists(keys, lambda k: ~k.isin(*KNOWN_FIELDS))
    light_nested = light_type.startswith("OBJECT") | light_type.startswith("ARRAY")
    action_ok = (
        action.isNull()
        | ((action_type == F.lit("STRING")) & action_text.isin(*fsm.ACTIONS))
        | ((action_type == F.lit("BIGINT")) & action_text.isin(*[str(k) for k in ACTION_ORDINALS]))
    )
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit(EMPTY))
        .when(malformed | keys.isNull(), F.lit(MALFORMED))
        .when(unknown_key, F.lit(UNKNOWN_FIELD))
        .when(F.is_variant_null(light) | F.is_variant_null(action), F.lit(NULL_FIELD))
        .when(light_nested, F.lit(BAD_LIGHT_ID))
        .when(~action_ok, F.lit(BAD_ACTION))
    )


# Strings, single marks and plain values of a JSON text.  Possessive, so that no text can use up the stack.
TOKEN_PATTERN = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[:{}\[\]]|[^\s",:{}\[\]]++'


def written_value(text: Column, field: Column) -> Column:
    """The plain value of the object's field number ``field`` (from 0) as it stands in the text.

    Variants keep only a number's value.  The text's tokens are folded one by one with the
    nesting depth reached; the value is the first token after the field's colon.
    """
    start = F.struct(field.alias("left"), F.lit(0).alias("depth"), F.lit(None).cast("string").alias("found"))

    def step(s: Column, token: Column) -> Column:
        depth = s["depth"] + token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int")
        colon = (token == ":") & (s["depth"] == 1)
        here = (s["left"] == -1) & s["found"].isNull()
        return F.struct((s["left"] - colon.cast("int")).alias("left"), depth.alias("depth"), F.when(here, token).otherwise(s["found"]).alias("found"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0)), start, step, lambda s: s["found"])


def last_place(keys: Column, key: str) -> Column:
    """Place (from 0) of the last ``key`` among the object's keys."""
    return (F.size(keys) - F.array_position(F.reverse(keys), key)).cast("int")


def light_text(text: Column, light: Column, light_type: Column, field: Column) -> Column:
    """A light id's text: strings unescaped, numbers as written, the default when absent."""
    written = F.when(~light_type.isin("STRING", "BOOLEAN"), written_value(text, field))
    return F.coalesce(written, light.cast("string"), F.lit(DEFAULT_LIGHT_ID))


def _action_from(action: Column, action_type: Column, action_text: Column) -> Column:
    by_ordinal = None
    for ordinal, name in ACTION_ORDINALS.items():
        cond = (action_type == F.lit("BIGINT")) & (action_text == F.lit(str(ordinal)))
        by_ordinal = F.when(cond, F.lit(name)) if by_ordinal is None else by_ordinal.when(cond, F.lit(name))
    return F.when(action.isNull(), F.lit(DEFAULT_ACTION)).otherwise(by_ordinal.otherwise(action_text))


def decode_columns(
    df: DataFrame,
    value: str = "value",
    error: str = "error",
    light_id: str = "light_id",
    action: str = "action",
) -> DataFrame:
    """Add ``error``, ``light_id`` and ``action`` decoded from the payload column ``value``.

    Payloads in the compact form (``COMPACT_PATTERN``) are decoded by one anchored
    regular expression.  The others go through stacked projections that refer to
    earlier results by name: the payload is parsed once per record (one
    ``from_json`` for the two fields, one for the keys), then the types are read once,
    then the outcome and the decoded values are derived from those columns.  Catalyst does not merge a
    projection into the next when that would repeat an expensive expression, so
    the parse is never evaluated again for each derived column.
    """
    v = F.col(value)
    text = _text(v)
    quick = df.select("*", F.regexp_extract(text, COMPACT_PATTERN, 2).alias("_pl_quick"))
    slow = F.coalesce(F.col("_pl_quick"), F.lit("")) == F.lit("")
    parsed = quick.select(
        "*",
        F.when(slow, parse_fields(v)).alias("_pl_fields"),
        F.when(slow, top_level_keys(v)).alias("_pl_keys"),
    )
    typed = parsed.select(
        "*",
        F.schema_of_variant(F.col(f"_pl_fields.{LIGHT_ID_FIELD}")).alias("_pl_light_type"),
        F.schema_of_variant(F.col(f"_pl_fields.{ACTION_FIELD}")).alias("_pl_action_type"),
        F.col(f"_pl_fields.{ACTION_FIELD}").cast("string").alias("_pl_action_text"),
    )
    light, act = F.col(f"_pl_fields.{LIGHT_ID_FIELD}"), F.col(f"_pl_fields.{ACTION_FIELD}")
    lt, at, atxt = F.col("_pl_light_type"), F.col("_pl_action_type"), F.col("_pl_action_text")
    bad = is_malformed(F.col("_pl_fields"))
    full_error = _error_from(v, bad, F.col("_pl_keys"), light, act, lt, at, atxt)
    checked = typed.select("*", F.when(slow, full_error).alias("_pl_error"))
    ok, id_field = F.col("_pl_error").isNull(), last_place(F.col("_pl_keys"), LIGHT_ID_FIELD)
    decoded = F.struct(
        F.col("_pl_error").alias(error),
        F.when(~slow, F.regexp_extract(text, COMPACT_PATTERN, 1)).when(ok, light_text(text, light, lt, id_field)).alias(light_id),
        F.when(~slow, F.col("_pl_quick")).when(ok, _action_from(act, at, atxt)).alias(action),
    )
    # The decoded columns come out of a generator: Spark does not push a filter on
    # generator output below it, so a later filter on the outcome cannot be
    # rewritten into the scan with the whole decode inlined (and evaluated twice).
    keep = [c for c in df.columns if c not in (error, light_id, action)]
    return checked.select(*keep, F.inline(F.array(decoded)))


def payload_error(value: Column | str) -> Column:
    """First validation rule the payload breaks, or null when it is valid (single expression).

    For whole tables prefer ``decode_columns``, which parses each payload once.
    """
    v = _col(value)
    fields = parse_fields(v)
    light, act = fields.getField(LIGHT_ID_FIELD), fields.getField(ACTION_FIELD)
    return _error_from(
        v, is_malformed(fields), top_level_keys(v), light, act, F.schema_of_variant(light), F.schema_of_variant(act), act.cast("string")
    )


def decode_payload(value: Column | str) -> Column:
    """Struct ``(error, light_id, action)`` as a single expression; null light and action when invalid."""
    v = _col(value)
    fields = parse_fields(v)
    light, act = fields.getField(LIGHT_ID_FIELD), fields.getField(ACTION_FIELD)
    at, atxt = F.schema_of_variant(act), act.cast("string")
    err = _error_from(v, is_malformed(fields), top_level_keys(v), light, act, F.schema_of_variant(light), at, atxt)
    return F.struct(
        err.alias("error"),
        F.when(err.isNull(), light_text(_text(v), light, F.schema_of_variant(light), last_place(top_level_keys(v), LIGHT_ID_FIELD))).alias("light_id"),
        F.when(err.isNull(), _action_from(act, at, atxt)).alias("action"),
    )


def repair_columns(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``repaired``, ``light_id`` and ``action``: the payload read by relaxed rules.

    Keys count whatever their ASCII case (the last one in the text wins), other keys are ignored,
    and a text action is taken without outer blanks and in any case.  The rest is as strict as
    ``decode_columns``: nulls, nested ids, other actions and broken JSON stay rejected.
    """
    text = _text(F.col(value))
    fields = df.withColumn("_fields", F.map_entries(F.from_json(text, "map<string,variant>", PARSE_OPTIONS)))

    def last(name: str) -> Column:
        return F.try_element_at(F.filter("_fields", lambda f: F.lower(f["key"]) == name.lower()), F.lit(-1))

    found = fields.withColumns({"_light": last(LIGHT_ID_FIELD), "_action": last(ACTION_FIELD)})
    light, action = F.col("_light.value"), F.col("_action.value")
    typed = found.withColumns({"_lt": F.schema_of_variant(light), "_at": F.schema_of_variant(action)})
    word = F.lower(F.btrim(action.cast("string"), F.lit(" \t\r\n")))
    command = F.when(F.col("_action").isNull(), F.lit(DEFAULT_ACTION))
    for ordinal, name in ACTION_ORDINALS.items():
        command = command.when((F.col("_at") == "BIGINT") & (action.cast("string") == str(ordinal)), F.lit(name))
        command = command.when((F.col("_at") == "STRING") & (word == name.lower()), F.lit(name))
    plain = F.col("_lt").isin("STRING", "BOOLEAN", "BIGINT", "DOUBLE") | F.col("_lt").startswith("DECIMAL")
    read = typed.withColumn("_command", command)
    clear = F.col("_fields").isNotNull() & (F.col("_light").isNull() | plain) & F.col("_command").isNotNull()
    out = read.withColumn("repaired", F.coalesce(clear, F.lit(False)))
    keys = F.transform(F.col("_fields"), lambda f: F.lower(f["key"]))
    light_id = F.when(F.col("repaired"), light_text(text, light, F.col("_lt"), last_place(keys, LIGHT_ID_FIELD.lower())))
    out = out.withColumns({"light_id": light_id, "action": F.when(F.col("repaired"), F.col("_command"))})
    return out.drop("_fields", "_light", "_action", "_lt", "_at", "_command")


def encode_event(light_id: Column | str, action: Column | str) -> Column:
    """UTF-8 bytes of ``{"lightId":ID,"action":"ACTION"}``: compact, lightId first.

    The id is written as a JSON string with quote, backslash and control
    characters escaped and every other character, non-ASCII included, as is.
    """
    return F.to_json(
        F.struct(_col(light_id).alias(LIGHT_ID_FIELD), _col(action).alias(ACTION_FIELD))
    ).cast("binary")
