"""Small tables that every text operator must cope with."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string"
# Made up for the tests: nulls, empty and repeated texts, a very long one, and a repeated row.
ODD = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", "a"), (4, "one two", "en", "b"), (5, "One  two\n", "en", "b"),
    (6, "один два", "ru", None), (7, "word " * 40000, "en", "c"), (4, "one two", "en", "b"), (8, "12 + 34 @ 5.6", None, "c"),
]


@pytest.fixture
def odd(spark):
    # Column names that operators use inside must not get in their way.
    return spark.createDataFrame(ODD, SCHEMA).selectExpr("*", "1 as size", "'x' as block", "2 as draw", "3 as _lines", "4 as ids", "5 as found")


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
