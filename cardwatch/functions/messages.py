"""Encoding rows as JSON messages and decoding messages into transactions.

Decoding follows the scorer's fixed-schema, permissive rules: a message is
UTF-8 JSON; in an object the 31 transaction names (exact case) take JSON
numbers (too large gives infinity) or the text "NaN"; any other value
gives null for that field only; unknown fields are ignored.  A null,
empty or non-object value, or text that is not JSON, gives all nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.features import usable_features
from cardwatch.schema import FEATURES, TRANSACTION_FIELDS

# Strict JSON: a bare NaN or single quotes make the whole text invalid.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_transactions(
    records: DataFrame,
    keep: list[str] | tuple = ("partition", "offset"),
    value_col: str = "value",
    fields: list[str] | tuple = tuple(TRANSACTION_FIELDS),
) -> DataFrame:
    """Parse each record's value into the 31 transaction fields.

    Adds ``is_object`` (the value is one JSON object) and ``value_is_null``.
    The parse and the object test are computed once per record inside one
    generator (``inline``), so filters on the fields later in the plan
    reuse the generator's output instead of repeating either per field.

    A value counts as an object when, put between brackets, it reads as strict
    JSON with exactly one element, an object; so two objects back to back or
    text after the end give nulls.  The parser takes numbers only (too large:
    infinity).  Where the text "NaN" occurs, the members are read as text
    too, since it stands for a number.  ``fields`` limits the parse to the fields a
    job needs (the object test does not depend on them).
    """
    fields = list(fields)
    schema = T.ArrayType(T.StructType([T.StructField(c, T.DoubleType()) for c in fields]))
    text = F.col(value_col).cast("string")
    listed = F.concat(F.lit("["), text, F.lit("]"))
    may_hold_nan = text.contains("NaN") | text.contains("\\u")
    flat = records.select(
        *keep,
        F.col(value_col).isNull().alias("value_is_null"),
        F.inline(
            F.array(
                F.struct(
                    F.from_json(listed, schema, _STRICT).alias("_parsed"),
                    F.when(may_hold_nan, F.from_json(listed, "array<map<string,string>>", _STRICT)).alias("_members"),
                )
            )
        ),
    )
    flat = flat.withColumn("_object", F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0))))

    def field(c: str):
        is_nan = F.get("_members", F.lit(0))[c] == "NaN"
        return F.when(F.col("_object").isNotNull() & is_nan, F.lit(float("nan"))).otherwise(F.col("_object")[c]).alias(c)

    return flat.select(*keep, "value_is_null", F.col("_object").isNotNull().alias("is_object"), *map(field, fields))


_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def repair_transactions(records: DataFrame, keep: list[str] | tuple = ("partition", "offset"), value_col: str = "value") -> DataFrame:
    """Parse values whose faults are only in how their fields were written.

    As ``decode_transactions``, but a leading byte-order mark is left out, names
    match in any letter case, and text that holds a number counts as that number,
    with or without spaces around it.  Of several names for one field, the exactly
    written one counts.
    """
    text = F.regexp_replace(F.col(value_col).cast("string"), "^\ufeff", "")
    members = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _STRICT)
    names = F.array(*map(F.lit, TRANSACTION_FIELDS))

    def number(entries: Column, name: Column) -> Column:
        named = F.filter(entries, lambda e: F.translate(e["key"], _CAPITALS, _SMALL) == F.lower(name))
        exact = F.filter(named, lambda e: e["key"] == name)
        value = F.when(F.size(exact) > 0, F.try_element_at(exact, F.lit(-1))).otherwise(F.get(named, F.lit(0)))["value"]
        trimmed = F.btrim(value, F.lit(" "))
        return (
            F.when(value == "NaN", float("nan"))
            # A number that is too large reads so, with the quotes; a string comes without them.
            .when(value == '"Infinity"', float("inf"))
            .when(value == '"-Infinity"', float("-inf"))
            .when(trimmed.rlike(_JSON_NUMBER), trimmed.try_cast("double"))
        )

    # Inside the generator, the text is parsed once however many fields are used later.
    found = F.transform(members, lambda m: F.transform(names, lambda name: number(F.map_entries(m), name)))
    flat = records.select(*keep, F.inline(F.array(F.struct(found.alias("_found")))))
    whole = F.when(F.size("_found") == 1, F.get("_found", F.lit(0)))
    return flat.select(*keep, *(F.get(whole, F.lit(i)).alias(c) for i, c in enumerate(TRANSACTION_FIELDS)))


def record_outcome() -> Column:
    """Outcome of a decoded record; the first rule that applies wins."""
    return (
        F.when(F.col("value_is_null"), F.lit("tombstone"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(~usable_features(FEATURES), F.lit("invalid_features"))
        .when(F.col("Time").isNull() | F.col("Amount").isNull(), F.lit("null_key"))
        .otherwise(F.lit("scorable"))
    )


def scorable() -> Column:
    """Every feature non-null and not NaN (Time, Amount and Class may be null)."""
    return usable_features(FEATURES)


def encode_transactions(df: DataFrame, fields: list[str] = TRANSACTION_FIELDS) -> DataFrame:
    """One keyless JSON message per row: ``key`` null, ``value`` UTF-8 bytes.

    Every name is written, never omitted; NaN and null become JSON null;
    doubles keep full precision (shortest round-trip form).  An infinity
    is written as the out-of-range number ``1e999``, which reads back as
    infinity and keeps the text strict JSON.
    """
    cols = []
    for f in df.select(*fields).schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    # to_json writes infinities as the strings "Infinity" and "-Infinity"; every
    # field here is a number, so those strings can only be infinities.
    text = F.regexp_replace(F.regexp_replace(text, ':"-Infinity"', ":-1e999"), ':"Infinity"', ":1e999")
    return df.select(F.lit(None).cast("binary").alias("key"), text.cast("binary").alias("value"))

