"""Removal of boilerplate lines: lines that a large share of one site's pages have in common."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.near_duplicates import SLOTS, TEXTS_AT_ONCE, band_keys, distinct_shingles, rows_per_band, signatures
from cardwatch.llm.tables import written
from cardwatch.llm.words import word_hashes

COPY = 0.8
"""Share of common five-word shingles that makes a page a near copy of its original."""
SIBLINGS = 0.6
"""Two near copies of one original are less alike than each is to it: about 0.65 at the share above."""


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _sketch(text: Column) -> Column:
    """Struct of ``bands``, keys of which near copies share some, and ``bits``, one of each signature slot."""
    rows = rows_per_band(COPY)

    def run(texts: pa.Array) -> pa.Array:
        bands, bits = [], []
        for words in word_hashes(texts):
            for first, text, elements in distinct_shingles(words, 5):
                slots = signatures(text, elements, min(TEXTS_AT_ONCE, len(words.starts) - 1 - first))
                bands += list(band_keys(slots, rows))
                bits += list(np.packbits((slots & np.uint64(1)).astype(bool), axis=1).view(np.int64))
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(bands, longs), pa.array(bits, longs)], ["bands", "bits"])

    return F.arrow_udf(run, "bands array<long>, bits array<long>")(text)


def _originals(pages: DataFrame) -> DataFrame:
    """For pages with near copies in their host, the smallest of them: columns page, original."""
    banded = pages.select("page", "sketch.bits", F.explode("sketch.bands").alias("band"), "host").withColumn("band", F.xxhash64("band", "host"))
    first = banded.groupBy("band").agg(F.min(F.struct("page", "bits")).alias("first"), F.max("page").alias("last")).where("first.page < last")
    # Of two unlike slots, half have the same bit.
    unlike = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("first.bits")[i])) for i in range(SLOTS // 64))
    return (
        banded.join(first, "band")
        .where(unlike <= (1 - SIBLINGS) / 2 * SLOTS)
        .groupBy("page")
        .agg(F.min("first.page").alias("original"))
    )


def boilerplate_lines(docs: DataFrame, host: str, ratio: float = 0.1, least_pages: int = 3) -> DataFrame:
    """Per host, the keys of the lines on more than ``ratio`` of its pages: columns host, lines.

    Equal pages and near copies count as one page, so a page that was copied
    many times, with or without small changes, does not turn its own lines into
    boilerplate.  A line must be on at least ``least_pages`` pages.  A host has
    at most (mean lines a page) / ratio such lines, so the array stays short
    however many pages the host has.
    """
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.btrim(x, F.lit(" \t\r")) != ""), _line_key))
    pages = written(
        docs.where("text is not null")
        .select(F.col(host).alias("host"), F.xxhash64("text", host).alias("page"), keys.alias("lines"), _sketch(F.col("text")).alias("sketch"))
        .dropDuplicates(["page"]),
        "boilerplate",
    )
    pages = pages.join(_originals(pages), "page", "left").select("host", F.coalesce("original", "page").alias("page"), "lines")
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = (
        pages.select("host", "page", F.explode("lines").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("with_line"))
        .where(F.col("with_line") >= least_pages)
    )
    same_host = counts["host"].eqNullSafe(totals["host"])
    return (
        counts.join(totals, same_host)
        .where(F.col("with_line") > ratio * F.col("pages"))
        .groupBy(counts["host"])
        .agg(F.collect_set("line").alias("lines"))
    )


def without_boilerplate(docs: DataFrame, host: str = "source", ratio: float = 0.1, least_pages: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; every row and every other column stays.

    Lines are compared without surrounding blanks; empty lines always stay.  A
    null host is a host of its own, and a null text stays null.
    """
    lines = written(boilerplate_lines(docs, host, ratio, least_pages), "boilerplate")
    # One struct holds the columns, so none of their names can clash.
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    kept = F.filter(_lines(F.col("doc.text")), lambda x: ~F.array_contains("lines", _line_key(x)))
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    cleaned = rows.join(lines, F.col(f"doc.{host}").eqNullSafe(F.col("host")), "left").withColumn("doc", F.col("doc").withField("text", text))
    return cleaned.select("doc.*")
