"""CSV export jobs against their reference SQL, plus hand-written edge cases."""

from __future__ import annotations

import os

import pytest

from cardwatch.plans import csv_jobs as J
from cardwatch.sources import csv_export as C
from tests.oracle import assert_same, duck

CASES = [
    (J.csv_file_check, J.CSV_FILE_CHECK_SQL),
    (J.csv_inferred_schema, J.CSV_INFERRED_SCHEMA_SQL),
    (J.load_labelled_csv, J.LOAD_LABELLED_CSV_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, sf, job, sql):
    data_dir = os.path.join(root, sf)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_line_rules(spark):
    header = C.EXPECTED_HEADER
    good = ",".join(["1e+05"] + ["0.5"] * 28 + ["2", '"1"'])
    lines = [
        ("a.csv", 1, header + "\r"),
        ("a.csv", 2, good + "\r"),
        ("a.csv", 3, "   "),
        ("a.csv", 4, header),
        ("a.csv", 5, good + ","),  # extra empty trailing field
        ("a.csv", 6, good.replace("0.5", "NA", 1)),
        ("a.csv", 7, good.replace("0.5", "x", 1)),
        ("a.csv", 8, good[:20]),  # truncated
        ("a.csv", 9, " " + good.replace(",", ", ")),
    ]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    rows = {r.line_no: (r.kind, r.reason) for r in C.classify_lines(df).collect()}
    assert rows == {
        1: ("header", None),
        2: ("data", None),
        3: ("blank", None),
        4: ("repeated_header", None),
        5: ("malformed", "field_count"),
        6: ("data", None),
        7: ("malformed", "not_numeric"),
        8: ("malformed", "field_count"),
        9: ("data", None),
    }
    check = C.file_checks(C.classify_lines(df)).collect()[0]
    assert (check.lines, check.header_ok, check.data_lines, check.malformed_lines, check.blank_lines, check.repeated_headers) == (9, True, 3, 3, 1, 1)
    types = {r.position: r.type for r in C.inferred_types(C.classify_lines(df)).collect()}
    assert types[1] == "double" and types[2] == "double" and types[31] == "int"


def test_columns_follow_each_files_header(spark, scratch):
    names = C.TRANSACTION_FIELDS
    values = {n: str(i) for i, n in enumerate(names)} | {"V1": "9" * 40}
    lines = []
    for file, order in [("a.csv", names), ("b.csv", names[::-1])]:
        lines += [(file, 1, ",".join(f'"{n}"' for n in order)), (file, 2, ",".join(values[n] for n in order))]
    path = os.path.join(scratch, "txn_csv_lines.parquet")
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(path)
    rows = J.load_labelled_csv(spark, scratch).collect()
    assert len(rows) == 2 and all(r[n] == float(values[n]) for r in rows for n in names)


def test_wrong_header_is_rejected(spark, scratch):
    lines = [("a.csv", 1, C.EXPECTED_HEADER), ("b.csv", 1, C.EXPECTED_HEADER.replace("V7", "W7"))]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(os.path.join(scratch, "txn_csv_lines.parquet"))
    with pytest.raises(ValueError, match="b.csv"):
        J.load_labelled_csv(spark, scratch)


def test_lines_are_not_shuffled_to_meet_their_header(spark, root, scratch):
    lines = spark.read.parquet(os.path.join(root, "sf0.01", "txn_csv_lines.parquet"))
    C.file_headers(lines).write.parquet(f"{scratch}/headers")
    plan = C.classify_lines(lines, spark.read.parquet(f"{scratch}/headers"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
