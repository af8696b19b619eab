"""Decode raw JSON messages into typed records.

Rules, applied to each message independently:

* A null or empty ``value`` is *skipped* (blank text is not trimmed away).
* Any other value must be one standard JSON object, else the message is
  *rejected*: blank text, ``null``, arrays, truncated text, HTML, single
  quotes, ``NaN`` and a leading byte-order mark all fail. Whitespace around the
  object and text after it are ignored.
* Field names match exactly; unknown fields are ignored; a missing or JSON-null
  field gives null.
* An INT field takes a JSON integer, or a string of an optional sign and
  decimal digits, within 32-bit range. A DOUBLE field takes a JSON number or a
  string holding one. A STRING field takes a JSON string, unchanged. Any other
  value of a declared field rejects the whole message.

Each declared field is parsed as a VARIANT so its JSON kind (string, integer,
decimal, boolean, ...) is known before it is cast. Everything runs as built-in
expressions inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKIPPED = "skipped"
REJECTED = "rejected"
KEPT = "kept"

# Reason given to a rejected message that is not one standard JSON object; a
# well-formed object is instead blamed on its first declared field that fails.
MALFORMED = "malformed"

# Name of the parser's corrupt-record column; it cannot clash with a declared field.
_CORRUPT = "__corrupt_record"

# A JSON number, as the only content of a quoted DOUBLE value.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An optional sign and decimal digits, as the only content of a quoted INT value.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _variant_schema(schema: T.StructType) -> T.StructType:
    fields = [T.StructField(f.name, T.VariantType()) for f in schema.fields]
    fields.append(T.StructField(_CORRUPT, T.StringType()))
    return T.StructType(fields)


def _typed(raw: Column, kind: Column, data_type: T.DataType) -> Column:
    """Typed value of one declared field held as a VARIANT of the given kind; null if it does not fit."""
    as_text = F.try_variant_get(raw, "$", "string")
    if isinstance(data_type, T.IntegerType):
        from_number = F.try_variant_get(raw, "$", "int")
        from_text = F.when(as_text.rlike(_SIGNED_DIGITS), as_text.try_cast("int"))
        value = F.when(kind == "BIGINT", from_number).when(kind == "STRING", from_text)
    elif isinstance(data_type, T.DoubleType):
        is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        from_text = F.when(as_text.rlike(_JSON_NUMBER), as_text.try_cast("double"))
        value = F.when(is_number, F.try_variant_get(raw, "$", "double")).when(
            kind == "STRING", from_text
        )
    elif isinstance(data_type, T.StringType):
        value = F.when(kind == "STRING", as_text)
    else:
        raise TypeError(f"unsupported message field type: {data_type.simpleString()}")
    return value.cast(data_type)


def decode_messages(
    messages: DataFrame, schema: T.StructType, value_col: str = "value", with_reason: bool = False
) -> DataFrame:
    """Add an ``outcome`` column and the decoded fields of ``schema`` to every message.

    ``outcome`` is ``skipped``, ``rejected`` or ``kept``; decoded fields are null
    unless the message is kept. All input columns are carried through. With
    ``with_reason`` a ``reason`` column follows ``outcome``: null unless the
    message is rejected, else ``malformed`` or ``field:<name>`` for the first
    declared field (in schema order) whose value does not fit its type.

    The parse, the fields' JSON kinds and the typed values are each produced by a
    one-row generator. A generator is a barrier to predicate push-down, so a later
    filter on ``outcome`` cannot be rewritten into a predicate that re-parses the
    JSON or re-casts a field once per mention; each message is parsed and cast once.
    Within a generator Spark evaluates an expression once per mention, so the kinds,
    which every typed value asks for several times, have one of their own.
    """
    value = F.col(value_col)
    parsed = F.from_json(
        value,
        _variant_schema(schema),
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": _CORRUPT,
            # Only standard JSON: no single-quoted names or strings, no NaN or Infinity.
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    columns, fields = messages.columns, list(enumerate(schema.fields))
    raw, kinds, typed = F.col("__parsed"), F.col("__kinds"), F.col("__typed")
    df = messages.select(*columns, F.explode(F.array(parsed)).alias("__parsed"))
    found = [(raw.isNotNull() & raw[_CORRUPT].isNull()).alias("well_formed")]
    found += [F.schema_of_variant(raw[f.name]).alias(f"k{i}") for i, f in fields]
    df = df.select(*columns, "__parsed", F.explode(F.array(F.struct(*found))).alias("__kinds"))
    values = [_typed(raw[f.name], kinds[f"k{i}"], f.dataType).alias(f"v{i}") for i, f in fields]
    df = df.select(*columns, "__kinds", F.explode(F.array(F.struct(*values))).alias("__typed"))
    # A field is acceptable when it is absent (missing or JSON null) or its typed value is non-null.
    checks = [
        kinds[f"k{i}"].isNull() | (kinds[f"k{i}"] == "VOID") | typed[f"v{i}"].isNotNull() for i, _ in fields
    ]
    all_ok = reduce(lambda a, b: a & b, checks, kinds["well_formed"])
    skipped = value.isNull() | (value == F.lit(""))
    outcome = (
        F.when(skipped, F.lit(SKIPPED))
        .when(F.coalesce(all_ok, F.lit(False)), F.lit(KEPT))
        .otherwise(F.lit(REJECTED))
    )
    df = df.withColumn("outcome", outcome)
    kept = F.col("outcome") == F.lit(KEPT)
    extra = []
    if with_reason:
        first_bad = F.coalesce(
            *[F.when(~check, F.lit(f"field:{f.name}")) for check, f in zip(checks, schema.fields)],
            F.lit(MALFORMED),
        )
        reason = F.when(
            F.col("outcome") == F.lit(REJECTED),
            F.when(kinds["well_formed"], first_bad).otherwise(F.lit(MALFORMED)),
        )
        extra = [reason.alias("reason")]
    return df.select(
        *columns,
        "outcome",
        *extra,
        *[F.when(kept, typed[f"v{i}"]).alias(f.name) for i, f in fields],
    )


def drop_empty_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep messages whose value is neither null nor the empty string; blanks stay."""
    value = F.col(value_col)
    return messages.where(value.isNotNull() & (value != F.lit("")))


def decoded_records(messages: DataFrame, schema: T.StructType, value_col: str = "value") -> DataFrame:
    """The kept messages with their decoded fields, without the raw value."""
    df = decode_messages(messages, schema, value_col)
    return df.where(F.col("outcome") == F.lit(KEPT)).drop("outcome", value_col)
