"""Column expressions that read one JSON event file.

An event file is valid when its text, trimmed of whitespace, is exactly one
JSON object.  Its top-level fields keep the characters that the file has: a
number stays ``1.50``.  Where a name is repeated, its last value counts.
Validation and field extraction run as built-in expressions, so parsing stays
in the JVM for batch and streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TEXT_FIELDS = ("event_id", "timestamp", "event_type", "id_municipio")
RATE_FIELD = "taxa_alfabetizacao_atualizada"
KNOWN_FIELDS = (*EVENT_TEXT_FIELDS, RATE_FIELD)

REASON_EMPTY = "vazio"
REASON_NOT_OBJECT = "nao_objeto"
REASON_INVALID = "invalido"

#: A character for private use that stands before numbers while a text is parsed; events don't hold it.
_NUMBER_MARK = ""
# Unrolled with possessive loops so long strings do not deepen the regex stack.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER = rf'\G([^"0-9-]*+(?:{_JSON_STRING}[^"0-9-]*+)*+)({_JSON_NUMBER})(?=[\s,\]}}]|$)'
_FLAT_OBJECT = rf'^[{{][^"{{}}\[\]]*+(?:{_JSON_STRING}[^"{{}}\[\]]*+)*+[}}]$'
_SCALAR = rf"^(?:{_JSON_STRING}|{_JSON_NUMBER}|true|false|null)$"
_ISO_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

JSON_WHITESPACE = " \t\n\r"


def trimmed(payload: Column) -> Column:
    """The text without leading and trailing JSON whitespace (spaces, tabs, line breaks)."""
    return F.btrim(payload, F.lit(JSON_WHITESPACE))


def _depth_step(c: Column) -> Column:
    return F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0)


def single_value(text: Column) -> Column:
    """True when nothing follows the first top-level value of a text that starts with valid JSON.

    Scalars and objects without nested brackets, the usual events, are settled
    by one linear match.  For others, string literals are blanked (so braces
    inside text do not count), whitespace is removed, and the nesting depth
    followed character by character: it must reach zero exactly once, and end
    there.
    """
    skeleton = F.regexp_replace(F.regexp_replace(text, _JSON_STRING, '""'), r"\s+", "")
    init = F.struct(F.lit(0).alias("d"), F.lit(0).alias("z"))

    def step(acc, c):
        d = acc["d"] + _depth_step(c)
        return F.struct(d.alias("d"), (acc["z"] + F.when(d == 0, 1).otherwise(0)).alias("z"))

    nested = text.rlike(r"^[\[{]") & F.aggregate(F.split(skeleton, ""), init, step, lambda a: (a["z"] == 1) & (a["d"] == 0))
    return F.when(text.rlike(_FLAT_OBJECT) | text.rlike(_SCALAR), F.lit(True)).otherwise(nested)


def members(text: Column) -> Column:
    """The names and values of the object that a text starts with, null when that isn't strict JSON.

    Numbers come as strings with a mark, which keeps their digits as written
    and tells them from strings.  A repeated name has an entry for each value.
    """
    marked = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    return F.from_json(marked, "map<string,string>", _STRICT)


def is_other_json(text: Column) -> Column:
    """Whether the text is one JSON value, of whatever kind."""
    return members(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull() & single_value(text)


def last_values(found: Column) -> Column:
    """The members with one entry for each name, its last."""
    names, entries = F.map_keys(found), F.map_entries(found)
    last = F.map_from_entries(F.filter(entries, lambda e, i: ~F.array_contains(
        F.slice(names, i + 2, F.size(names)), e["key"])))
    return F.when(F.size(F.array_distinct(names)) < F.size(names), last).otherwise(found)


def as_written(value: Column) -> Column:
    """A string's content, or the JSON text of another value."""
    unmarked = F.regexp_replace(F.regexp_replace(value, f"^{_NUMBER_MARK}", ""), f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return F.when(value.contains(_NUMBER_MARK), unmarked).otherwise(value)


def number(value: Column) -> Column:
    """The value of a JSON number; null for strings, other values, and numbers beyond a double's range."""
    found = F.when(value.startswith(_NUMBER_MARK), F.substr(value, F.lit(2)).try_cast("double"))
    return F.when(F.abs(found) != F.lit(float("inf")), found)


def extra_fields(found: Column, known=KNOWN_FIELDS) -> Column:
    """Every other top-level field, name to value (strings as content, others as JSON text)."""
    others = F.map_filter(found, lambda k, v: ~k.isin(*known))
    return F.transform_values(others, lambda k, v: F.coalesce(as_written(v), F.lit("null")))


def event_time(ts_text: Column) -> Column:
    """ISO-8601 text with an offset (or Z) as a UTC instant; anything else is null."""
    return F.when(ts_text.rlike(_ISO_WITH_OFFSET), ts_text.try_cast("timestamp"))


def normalized_type(event_type: Column) -> Column:
    """Event type trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(event_type))
