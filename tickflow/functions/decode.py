"""Column expressions that turn topic messages into typed ticks.

Everything here is a built-in Spark expression, so decoding stays in the JVM
and fuses with the surrounding projections.  One definition serves batch and
streaming reads.

Rules:

* The value is read as one UTF-8 JSON object; anything else (truncated text,
  an array, a bare literal, single quotes) gives ten NULL fields and the row
  is kept.  Field names are case-sensitive, unknown keys are ignored and a
  JSON number counts as its text.
* ``rank`` accepts optional spaces, a sign, digits and a fraction that is cut
  toward zero (``'3.9'`` is 3, ``'.5'`` is 0); anything else, or a value
  outside 32 bits, is NULL.
* A figure accepts decimal or exponent text, ``NaN`` or ``Infinity`` with
  optional sign and spaces; anything else is NULL.
* A time is an ISO-8601 date with an optional time after ``T`` or a space,
  an optional fraction and an optional zone; no zone means UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.schema import FIGURES, WIRE_TICK

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Marks the element after the text in a parsed array: a text that closes the array early loses it.
_END = "\x01end"

# Optional spaces, sign, digits with an optional fraction (or a bare fraction).
RANK_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# Decimal or exponent number text with optional sign and spaces.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# NaN and infinity spellings that a JSON writer or a float parser produce.
SPECIAL_PATTERN = r"(?i)^\s*[+-]?(nan|inf|infinity)\s*$"
# Either of the two: the text a figure may hold.
FIGURE_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
# ISO-8601 date, optional time after 'T' or a space, fraction and zone.
ISO_TIME_PATTERN = (
    r"^\s*\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?\s*$"
)


def message_text(value: Column) -> Column:
    """The message bytes as UTF-8 text."""
    return value.cast("string")


def one_object(text: Column, schema: T.StructType, end: str) -> Column:
    """The JSON object that the text holds, as a struct; NULL unless the text is exactly one object.

    Parsed by itself, text is read up to the end of its first value and the rest is ignored.  Inside an
    array anything after that value is an error or one more element.  So the text is parsed as the first of
    two elements, and the second must be ``end``, an object that no text holds.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f",{end}]")), T.ArrayType(schema), _JSON_OPTIONS)
    last = F.from_json(F.lit(end), schema)

    def whole(elements: Column) -> Column:
        only = (F.size(elements) == 2) & F.get(elements, F.lit(1)).eqNullSafe(last) & text.rlike(r"^[ \t\r\n]*\{")
        return F.when(only, F.get(elements, F.lit(0)))

    # The parsed array is the variable of a lambda: it is worked out once, however often it is looked at.
    return F.get(F.transform(F.array(parsed), whole), F.lit(0))


def parse_message(text: Column) -> Column:
    """The ten wire fields of a message as a struct, NULL unless the message is one object."""
    return one_object(text, WIRE_TICK, '{"symbol":"\\u0001end"}')


def value_kinds(text: Column) -> Column:
    """Each top-level key of a JSON object with the kind of its value: text, number, null or other.

    An array of ``key, kind``, NULL unless the text is exactly one object; a repeated key stands as often as it occurs.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"\\u0001end":0}]')), "array<map<string,variant>>", _JSON_OPTIONS)
    whole = (F.size(parsed) == 2) & F.map_contains_key(F.get(parsed, F.lit(1)), F.lit(_END)) & text.rlike(r"^[ \t\r\n]*\{")

    def kind(value: Column) -> Column:
        name = F.schema_of_variant(value)
        return (
            F.when(value.isNull() | (name == "VOID"), "null")
            .when(name == "STRING", "text")
            .when(name.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"), "number")
            .otherwise("other")
        )

    pairs = F.map_entries(F.get(parsed, F.lit(0)))
    kinds = F.transform(pairs, lambda p: F.struct(p["key"].alias("key"), kind(p["value"]).alias("kind")))
    return F.when(whole, kinds)


def to_rank(text: Column) -> Column:
    """Read rank text as an int, cutting a fraction toward zero."""
    sign = F.regexp_extract(text, r"^\s*([+-]?)", 1)
    whole = F.regexp_extract(text, r"^\s*[+-]?(\d*)", 1)
    return F.when(
        text.rlike(RANK_PATTERN), F.concat(sign, F.lit("0"), whole).try_cast("int")
    )


def to_figure(text: Column) -> Column:
    """Read figure text as a double; NaN and infinities are kept."""
    # A JSON NaN or infinity literal reaches us quoted, e.g. '"NaN"'.
    bare = F.when(
        text.startswith('"'), F.regexp_replace(text, r'^\s*"([+-]?(NaN|Infinity))"\s*$', "$1")
    ).otherwise(text)
    return F.when(bare.rlike(FIGURE_PATTERN), F.trim(bare).try_cast("double"))


def to_time(text: Column) -> Column:
    """Parse ISO-8601 tick text to a timestamp; NULL when it does not parse.

    Needs a UTC session so that text without a zone reads as UTC.
    """
    return F.when(text.rlike(ISO_TIME_PATTERN), F.trim(text).try_cast("timestamp"))


def point_of_line(line: Column) -> Column:
    """A line-protocol record, as :func:`tickflow.functions.encode.line_protocol` writes it, as a point; missing fields are NULL."""
    pattern = r"(?s)^((?:\\.|[^,\\])*),symbol=(.*) ([^ ]+) (-?\d+)$"

    def tag(group: int) -> Column:
        return F.regexp_replace(F.regexp_extract(line, pattern, group), r"\\([, =])", "$1")

    values = F.str_to_map(F.regexp_extract(line, pattern, 3), F.lit(","), F.lit("="))
    nanos = F.regexp_extract(line, pattern, 4).try_cast("decimal(38,0)")
    return F.struct(
        tag(1).alias("_measurement"),
        tag(2).alias("symbol"),
        F.timestamp_micros(F.floor(nanos / 1000).cast("long")).alias("_time"),
        F.rtrim(F.try_element_at(values, F.lit("rank")), F.lit("i")).try_cast("int").alias("rank"),
        *[F.try_element_at(values, F.lit(name)).try_cast("double").alias(name) for name in FIGURES],
    )


def typed_fields(prefix: str = "") -> list[Column]:
    """Cast the ten wire text columns to the typed tick columns."""
    return [
        F.col(f"{prefix}symbol").alias("symbol"),
        F.col(f"{prefix}timestamp").alias("timestamp"),
        to_rank(F.col(f"{prefix}rank")).alias("rank"),
        *[to_figure(F.col(f"{prefix}{name}")).alias(name) for name in FIGURES],
    ]


def is_finite(c: Column) -> Column:
    """Not NULL, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
