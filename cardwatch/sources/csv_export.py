"""Labelled CSV exports: read as files, or parsed from their raw lines.

``read_csv_export`` is the plain file read with header and type
inference.  The line-level functions take a table of raw lines
(``file``, ``line_no``, ``line``) and apply the same rules as a column
expression per line, so a malformed line is quarantined with a reason
instead of failing or silently shifting a row.

Rules: a trailing carriage return is not part of a line; line 1 of each
file is its header; blank (or spaces-only) lines and lines equal to the
header are skipped; other lines split on commas, each field trimmed of
spaces and then of one pair of surrounding double quotes; ``NA`` and
empty fields are null.  A line whose field count differs from the
header's, or with a non-numeric field, is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schema import TRANSACTION_FIELDS

# The header every transaction export starts with.
EXPECTED_HEADER = ",".join(f'"{c}"' for c in TRANSACTION_FIELDS)

# A decimal number literal, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def read_csv_export(spark: SparkSession, path: str, infer: bool = True, schema=None) -> DataFrame:
    """Read export files with a header; types inferred (an extra pass) unless ``schema`` is given."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def _fields(text: Column) -> Column:
    parts = F.split(text, ",", -1)
    cleaned = F.transform(parts, lambda f: F.regexp_replace(F.trim(f), r'^"(.*)"$', "$1"))
    return F.transform(cleaned, lambda f: F.when((f != F.lit("")) & (f != F.lit("NA")), f))


def _text() -> Column:
    return F.regexp_replace(F.col("line"), "\r$", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """The header of each file: file, _header, header_ok (it is the expected one) and names."""
    return lines.where(F.col("line_no") == 1).select(
        "file",
        _text().alias("_header"),
        (_text() == F.lit(EXPECTED_HEADER)).alias("header_ok"),
        _fields(_text()).alias("names"),
    )


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Each line with its kind and, for data lines, its field values as text.

    ``kind`` is header, blank, repeated_header, data or malformed;
    ``reason`` says why a line is malformed (bad_header, field_count or
    not_numeric).  ``headers`` may hold what ``file_headers`` gives, as a written table:
    its size is then known and, unless there are very many files, it goes to
    the lines instead of the lines being shuffled by file.
    """
    base = lines.select("file", "line_no", "line", _text().alias("_text"))
    headers = file_headers(lines) if headers is None else headers
    j = base.join(headers, "file", "left").withColumn("values", _fields(F.col("_text")))
    not_numeric = F.exists("values", lambda v: v.isNotNull() & ~v.rlike(NUMBER_PATTERN))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.trim(F.col("_text")) == F.lit(""), "blank")
        .when(F.col("_text") == F.col("_header"), "repeated_header")
        .when(F.size("values") != F.size("names"), "malformed")
        .when(not_numeric, "malformed")
        .otherwise("data")
    )
    reason = (
        F.when(F.size("values") != F.size("names"), "field_count").when(not_numeric, "not_numeric")
    )
    j = j.withColumn("kind", kind).withColumn("reason", F.when(F.col("kind") == "malformed", reason))
    return j.select("file", "line_no", "line", "header_ok", "kind", "reason", "names", "values")


def file_checks(classified: DataFrame) -> DataFrame:
    """Per file: lines, header check, and counts of data, malformed, blank and repeated-header lines."""
    k = F.col("kind")
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("header_ok"))), F.lit(False)).alias("header_ok"),
        F.count_if(k == "data").alias("data_lines"),
        F.count_if(k == "malformed").alias("malformed_lines"),
        F.count_if(k == "blank").alias("blank_lines"),
        F.count_if(k == "repeated_header").alias("repeated_headers"),
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Malformed lines with file, line number, reason and text."""
    return classified.where(F.col("kind") == "malformed").select("file", "line_no", "reason", "line")


def header_names(classified: DataFrame) -> list[str]:
    """Column names from the header of the first file (by name); one row reaches the driver."""
    first = classified.where(F.col("line_no") == 1).orderBy("file").select("values").limit(1).collect()
    if not first:
        raise ValueError("no header line found")
    names = [v if v is not None else "" for v in first[0]["values"]]
    if any(not n for n in names) or len(set(names)) != len(names):
        raise ValueError(f"header names must be present and unique: {names}")
    return names


def check_headers(classified: DataFrame, names: list[str]) -> None:
    """Raise if a file's header does not hold exactly ``names``, in any order."""
    wanted = F.array(*map(F.lit, sorted(names)))
    wrong = classified.where((F.col("line_no") == 1) & ~F.array_sort("names").eqNullSafe(wanted)).select("file", "line").first()
    if wrong:
        raise ValueError(f"{wrong.file}: header {wrong.line!r} does not hold the columns {names}")


def in_order(classified: DataFrame, names: list[str]) -> DataFrame:
    """Put every line's values in the order of ``names``, by the header of its own file."""
    placed = F.array(*(F.get("values", (F.array_position("names", n) - 1).cast("int")) for n in names))
    same = F.col("names") == F.array(*map(F.lit, names))
    return classified.withColumn("values", F.when(same, F.col("values")).otherwise(placed))


def inferred_types(classified: DataFrame) -> DataFrame:
    """Per column position: int, bigint, double or string, over the non-null values of data lines.

    int when every value is an integer literal within 32 bits, bigint
    within 64 bits, double when every value is a number, string otherwise
    (or when the column holds no value).
    """
    data = classified.where(F.col("kind") == "data").select(F.posexplode("values").alias("position", "v"))
    v = F.col("v")
    whole = F.when(v.rlike(INTEGER_PATTERN), v.try_cast("decimal(38,0)"))
    within = lambda bits: F.coalesce(whole.between(-(2**bits), 2**bits - 1), F.lit(False))
    stats = data.where(v.isNotNull()).groupBy("position").agg(
        F.bool_and(within(31)).alias("_i"),
        F.bool_and(within(63)).alias("_l"),
        F.bool_and(v.rlike(NUMBER_PATTERN)).alias("_d"),
    )
    return stats.select(
        (F.col("position") + 1).cast("int").alias("position"),
        F.when(F.col("_i"), "int").when(F.col("_l"), "bigint").when(F.col("_d"), "double").otherwise("string").alias("type"),
    )


def typed_rows(classified: DataFrame, names: list[str], types: dict[int, str]) -> DataFrame:
    """Data lines as typed rows: ``file``, ``line_no`` and one column per header name.

    ``try_element_at`` and ``try_cast`` give the same values on data lines
    (already checked for width and numbers) and cannot fail when the
    optimizer evaluates a later filter on these columns before the
    data-line filter.
    """
    data = classified.where(F.col("kind") == "data")
    cols = [
        F.try_element_at("values", F.lit(i + 1)).try_cast(types.get(i + 1, "string")).alias(n) for i, n in enumerate(names)
    ]
    return data.select("file", "line_no", *cols)
