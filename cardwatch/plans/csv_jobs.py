"""Jobs over raw labelled CSV export lines: file checks, type inference, typed load, training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.model_jobs import train_model
from cardwatch.session import default_model_path, run_dir
from cardwatch.sources import csv_export as C
from cardwatch.sources.tables import read_table

# Reference SQL shared by the CSV queries: every line classified by the export rules.
CLASSIFIED_CTE = """
b AS (SELECT file, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM txn_csv_lines),
h AS (SELECT file, t AS header, len(string_split(t, ',')) AS width FROM b WHERE line_no = 1),
v AS (SELECT b.*, h.header, h.width,
             list_transform(list_transform(string_split(b.t, ','), lambda f: regexp_replace(trim(f), '^"(.*)"$', '\\1')),
                            lambda f: CASE WHEN f = '' OR f = 'NA' THEN NULL ELSE f END) AS vals
      FROM b LEFT JOIN h USING (file)),
c AS (SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN trim(t) = '' THEN 'blank' WHEN t = header THEN 'repeated_header'
                     WHEN len(vals) <> width THEN 'malformed'
                     WHEN len(list_filter(vals, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0 THEN 'malformed'
                     ELSE 'data' END AS kind FROM v)
"""

CSV_FILE_CHECK_SQL = (
    "WITH "
    + CLASSIFIED_CTE
    + """
SELECT file, count(*)::BIGINT AS lines, coalesce(bool_or(line_no = 1 AND t = '"""
    + C.EXPECTED_HEADER.replace("'", "''")
    + """'), false) AS header_ok,
       count(*) FILTER (WHERE kind = 'data')::BIGINT AS data_lines, count(*) FILTER (WHERE kind = 'malformed')::BIGINT AS malformed_lines,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank_lines, count(*) FILTER (WHERE kind = 'repeated_header')::BIGINT AS repeated_headers
FROM c GROUP BY file"""
)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    # Written once: every job reads the classified lines several times.
    path = run_dir(spark, "csv_lines")
    lines = read_table(spark, data_dir, "txn_csv_lines")
    C.file_headers(lines).write.parquet(f"{path}/headers")
    C.classify_lines(lines, spark.read.parquet(f"{path}/headers")).write.parquet(f"{path}/classified")
    return spark.read.parquet(f"{path}/classified")


def csv_file_check(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validate each export file and quarantine its malformed lines with file, line number and reason."""
    classified = _classified(spark, data_dir)
    out = quarantine or run_dir(spark, "csv_file_check") + "/quarantine"
    C.quarantined_lines(classified).write.mode("overwrite").parquet(out)
    result = C.file_checks(classified)
    return result


CSV_INFERRED_SCHEMA_SQL = (
    "WITH "
    + CLASSIFIED_CTE
    + """,
names AS (SELECT unnest(list_transform(string_split(t, ','), lambda f: regexp_replace(trim(f), '^"(.*)"$', '\\1'))) AS name,
                 generate_subscripts(string_split(t, ','), 1) AS position
          FROM (SELECT t FROM b WHERE line_no = 1 ORDER BY file LIMIT 1)),
vals AS (SELECT unnest(vals) AS x, generate_subscripts(vals, 1) AS position FROM c WHERE kind = 'data'),
types AS (SELECT position,
    CASE WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 'int'
         WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807) THEN 'bigint'
         ELSE 'double' END AS type
  FROM vals WHERE x IS NOT NULL GROUP BY position)
SELECT names.position::INT AS position, name, coalesce(type, 'string') AS type FROM names LEFT JOIN types USING (position)"""
)


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of the exports as a header-and-inference read would infer them."""
    classified = _classified(spark, data_dir)
    names = C.header_names(classified)
    named = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, name string")
    types = C.inferred_types(C.in_order(classified, names))
    return named.join(types, "position", "left").selectExpr("position", "name", "coalesce(type, 'string') AS type")


def load_export(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed transactions from the raw export lines; malformed lines go to ``quarantine``.

    Every file's header must hold the transaction fields, in any order; types are inferred over all well-formed lines first, so the
    small per-column type table is the only thing brought to the driver.
    """
    classified = _classified(spark, data_dir)
    names = C.TRANSACTION_FIELDS
    C.check_headers(classified, names)
    classified = C.in_order(classified, names)
    types = {r["position"]: r["type"] for r in C.inferred_types(classified).collect()}
    out = quarantine or run_dir(spark, "load_labelled_csv") + "/quarantine"
    C.quarantined_lines(classified).write.mode("overwrite").parquet(out)
    return C.typed_rows(classified, names, types)


LOAD_LABELLED_CSV_SQL = (
    "WITH "
    + CLASSIFIED_CTE
    + "SELECT file, line_no, "
    + ", ".join(
        f'vals[{i + 1}]::{"INTEGER" if n == "Class" else "DOUBLE"} AS "{n}"' for i, n in enumerate(C.TRANSACTION_FIELDS)
    )
    + " FROM c WHERE kind = 'data'"
)


def load_labelled_csv(spark: SparkSession, data_dir: str, quarantine: str | None = None, table: str | None = None) -> DataFrame:
    """Read raw labelled CSV lines into a typed transaction table, quarantining malformed lines."""
    path = table or run_dir(spark, "load_labelled_csv") + "/transactions"
    load_export(spark, data_dir, quarantine).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_from_csv_export(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the fraud model straight from the raw CSV exports; report train/test sizes and AUC."""
    rows = load_export(spark, data_dir)
    path = model_path or default_model_path(spark, data_dir) + "_from_csv"
    _, result = train_model(spark, rows, path)
    return result
