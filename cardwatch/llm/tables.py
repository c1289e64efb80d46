"""Reading the text tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.session import run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh table in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation,
    and the optimizer knows the table's size when it picks a join.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, within: list[str], part: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before this one, by ``part`` and then ``order``, per ``within``.

    Only the parts' sums are ordered together; the rows are ordered inside their part.
    """
    sums = df.groupBy(*within, part).agg(F.sum(value).alias("_sum"))
    ahead = Window.rowsBetween(Window.unboundedPreceding, -1)
    over = ahead.partitionBy(*within).orderBy(part) if within else ahead.orderBy(part)
    offsets = sums.select(
        *(F.col(c).alias(f"_{c}") for c in [*within, part]), F.coalesce(F.sum("_sum").over(over), F.lit(0)).alias("_before")
    )
    match = [df[c].eqNullSafe(offsets[f"_{c}"]) for c in [*within, part]]
    inside = ahead.partitionBy(*within, part).orderBy(*order)
    return (
        df.join(offsets, match)
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .select(*df.columns, name)
    )


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """Component of every node of an undirected graph with edges (a, b): columns node, component.

    The component is named by its smallest node.  Each pass points the larger
    neighbours of every node at its smallest one, then does the same for the
    smaller neighbours; the passes end when the edges stay as they are, after
    about log(longest path) passes.  A node with very many neighbours only adds
    rows to joins and map-side minima, never a group held in memory.
    """

    def star(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        return pairs.join(low, "a")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(edges.select("a", "b").where("a <> b").distinct(), job)
    before = mark(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = star(large)
        edges = written(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .distinct(),
            job,
        )
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
