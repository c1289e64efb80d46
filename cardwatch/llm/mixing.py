"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled and cut into blocks of equal word counts.
Golden-ratio points, sent through the cumulative weights, say which source
gives the next block, so any stretch of the schedule is close to the target
mix.  The k-th slot of a source takes its k-th block, and starts over after
the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.ordering import with_position
from cardwatch.llm.tables import running_total, written

SLOTS = 1 << 17
"""Blocks that the whole input is cut into, whatever its size."""
LEAST_BLOCKS = 256
"""Blocks that even the smallest source is cut into, so that it too comes near its target."""
SHUFFLE_WORDS = 1 << 18
SOURCES_AT_ONCE = 4096
GOLDEN = 0.6180339887498949
_CELL = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    return F.xxhash64("doc_id", "text", F.lit(seed))


def source_targets(sources: DataFrame, weights: list[float], most: int) -> DataFrame:
    """Add to (source, source_size) each source's place in code point order (``pos``), its weight and its target.

    The targets share the total size by weight; none is above ``most`` times
    its source, and what is cut off is shared out again among the others.
    """
    placed = with_position(sources, [F.col("source").asc_nulls_last()])
    cycle = F.array(*map(F.lit, map(float, weights)))
    placed = written(placed.withColumn("weight", F.get(cycle, F.pmod(F.col("pos") - 1, F.lit(len(weights))).cast("int"))), "mixing")
    level = 0.0
    limit = most * F.col("source_size")
    while True:
        # Sources that would pass their limit at this level keep the limit; the level rises for the rest.
        full = F.lit(level) * F.col("weight") >= limit
        got = placed.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, limit)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        rise = ((got.total or 0) - (got.fixed or 0)) / got.open if got.open else level
        if rise <= level * (1 + 1e-12):
            break
        level = rise
    return placed.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))


def schedule(targets: DataFrame, total: int, most: int) -> DataFrame:
    """The slots that each block takes: source, block, slots (1 to ``most`` of them); blocks not taken are left out."""
    plan = targets.where("source_size > 0").withColumn(
        "blocks",
        F.least("source_size", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") * F.lit(SLOTS / max(total, 1))))),
    )
    plan = plan.withColumn("share", F.col("target") * F.col("blocks") / F.col("source_size"))
    plan = plan.withColumn("_part", F.floor(F.col("pos") / SOURCES_AT_ONCE))
    plan = running_total(plan, [], "_part", [F.col("source").asc_nulls_last()], "share", "low")
    slots = int(plan.agg(F.sum("share")).first()[0] or 0)
    point = F.pmod((F.col("slot") + 0.5) * F.lit(GOLDEN), F.lit(1.0)) * F.lit(float(slots))
    points = plan.sparkSession.range(slots).select(F.col("id").alias("slot")).withColumn("point", point)
    cells = F.sequence(F.floor(F.col("low") / _CELL), F.floor((F.col("low") + F.col("share")) / _CELL))
    return (
        points.withColumn("cell", F.floor(F.col("point") / _CELL))
        .join(plan.withColumn("cell", F.explode(cells)), "cell")
        .where("point >= low and point < low + share")
        .withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1)
        .where(F.col("rank") < most * F.col("blocks"))
        .groupBy("source", (F.col("rank") % F.col("blocks")).alias("block"))
        .agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    )


def mix_sources(docs: DataFrame, weights: list[float] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """Decide how many of its words each document gives to the mix, and where in it they stand.

    ``docs`` needs doc_id, source and text.  Returns one row per document:
    doc_id, source, size (words), source_size, target (words its source should
    give), taken (words it gives, repeats counted) and pieces, an array of
    (start, words, slots) over its words: reading all pieces by slot gives the
    mix, any stretch of which is close to the target shares.  No word is taken more than
    ``most`` times.  Null is a source of its own, and a text without words gives nothing.
    The result depends only on the rows and ``seed``.
    """
    return _given(docs, weights, most, seed).drop("draw")


def _given(docs: DataFrame, weights: list[float], most: int, seed: int) -> DataFrame:
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")), "mixing")
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), most), "mixing")
    total = sized.agg(F.sum("size")).first()[0] or 0
    taken = schedule(targets, total, most)

    columns = ["doc_id", "source", "size", "source_size", "target", "draw"]
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    blocks = F.least("source_size", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") * F.lit(SLOTS / max(total, 1)))))
    filled = rows.where("size > 0").withColumn("_part", F.pmod(F.col("draw"), F.ceil(F.col("source_size") / SHUFFLE_WORDS)))
    filled = running_total(filled, ["source"], "_part", [F.col("draw"), F.col("doc_id")], "size", "first").withColumn("blocks", blocks)
    # Word w of a source is in the block b for which b <= w * blocks / source_size < b + 1.
    edge = lambda b: F.expr(f"({b} * source_size + blocks - 1) div blocks")
    cut = (
        filled.withColumn("block", F.explode(F.expr("sequence(first * blocks div source_size, (first + size - 1) * blocks div source_size)")))
        .withColumn("start", F.greatest(edge("block"), F.col("first")))
        .withColumn("words", F.least(edge("(block + 1)"), F.col("first") + F.col("size")) - F.col("start"))
        .withColumn("start", F.col("start") - F.col("first"))
    )
    taken = taken.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "slots")
    slots = F.coalesce("slots", F.array().cast("array<bigint>"))
    given = (
        cut.join(taken, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
        .groupBy(*columns, "first")
        .agg(
            F.sum(F.col("words") * F.size(slots)).alias("taken"),
            F.array_sort(F.collect_list(F.struct("start", "words", slots.alias("slots")))).alias("pieces"),
        )
        .drop("first")
    )
    none = rows.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"), F.array().cast(given.schema["pieces"].dataType).alias("pieces"))
    return given.union(none)


def mixed_documents(docs: DataFrame, weights: list[float] = (1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row for each time that a document is taken.

    Documents are taken whole: of one at the edge of what its source gives, the mix
    takes all if half of its words or more would be in, and nothing otherwise.  Rows
    that share doc_id and text, null too, are taken equally often.
    """
    times = lambda least: F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + F.when(F.size(p["slots"]) >= least, p["words"]).otherwise(0))
    mixed = (
        _given(docs, weights, most, seed)
        .where("taken > 0")
        .select(F.col("doc_id").alias("id"), F.col("draw").alias("same"), F.explode(F.filter(F.sequence(F.lit(1), F.lit(most)), lambda n: 2 * times(n) >= F.col("size"))).alias("time"))
        .distinct()
    )
    # One struct holds the columns, so none of their names can clash.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _draw(seed).alias("draw"))
    return rows.join(mixed, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("draw") == F.col("same"))).select("doc.*")
