"""Mix document sources to target weights with a low-discrepancy schedule.

The documents of a source, in a fixed shuffled order, form one stream of words that is cut
into equal blocks.  The mix is a sequence of slots, one block each.  Slot ``i`` takes the
``i``-th point of the golden-ratio sequence and maps it through the cumulative shares of the
sources, so every stretch of the mix holds each source close to its share.  The ``r``-th slot
of a source takes its ``r``-th block, going round the stream a second time where needed.

A null text has size 0; a null source is a source of its own.  Documents of size 0 are
returned with nothing taken.  Rows with equal ids are separate documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesolens.llm.storage import written

BLOCK_WORDS = 64
WEIGHTS = (3, 1, 2)
# Fractional part of the golden ratio, and that of its product with 2**20.
_GOLDEN = (math.sqrt(5) - 1) / 2
_STEP = 1 << 20
_GOLDEN_STEP = (_STEP * _GOLDEN) % 1.0
_CELLS = 4096
_GROUP_ROWS = 4096


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights=WEIGHTS) -> DataFrame:
    """Words wanted of each source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``).  The sources share ``share`` times
    all words by weight (``weights`` repeat over the sources in code point order, null last); none
    gets over ``most`` times its size, and what that leaves goes to the others by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * most)
    rows = rows.withColumn("level", F.col("most") / F.col("weight"))
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy()) * share
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumns({"total": total, "before": before, "rest": rest})
    # A source is full if giving every later one the same level still fits the total.
    rows = rows.withColumn("full", F.col("before") + F.col("level") * F.col("rest") <= F.col("total"))
    share_left = (F.col("total") - F.col("before")) / F.col("rest")
    level = F.min_by(share_left, F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(level * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", target.alias("target"))


def _offsets(rows: DataFrame, keys: list[str], group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of the same ``keys``, ordered by ``group``, then ``order``.

    Sums per group come first, so that a key holding most rows is still spread over many tasks.
    """
    totals = rows.groupBy(*keys, group).agg(F.sum(value).alias("_total"))
    across = Window.partitionBy(*keys).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *[F.col(k).alias(f"_{k}") for k in [*keys, group]],
        F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_before"),
    )
    within = Window.partitionBy(*keys, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, group]]
    joined = rows.join(before, same).withColumn(name, F.col("_before") + F.col("_within"))
    return joined.drop("_before", "_within", *[f"_{k}" for k in [*keys, group]])


def schedule(spark, targets: DataFrame, slots: int) -> DataFrame:
    """The source of each slot and the slot's rank within that source: ``slot, source_no, rank``.

    ``targets`` has ``source_no`` and ``target``.  Shares are laid over a grid of cells first, so
    that finding the source of a point is an equality join with a handful of rows.
    """
    order = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = targets.withColumn("high", F.sum("target").over(order) / F.sum("target").over(Window.partitionBy()))
    ends = ends.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
    # Rounding may leave the last end just below 1.
    last = F.col("source_no") == F.max("source_no").over(Window.partitionBy())
    ends = ends.withColumn("high", F.when(last, F.lit(1.0)).otherwise(F.col("high"))).filter("high > low")
    cells = ends.select(
        "source_no", "low", "high",
        F.explode(
            F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))
        ).alias("cell"),
    )
    point = ((F.col("slot") % _STEP) * _GOLDEN + F.floor(F.col("slot") / _STEP) * _GOLDEN_STEP) % 1.0
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
    placed = (
        points.withColumn("cell", F.floor(F.col("point") * _CELLS))
        .join(cells, "cell")
        .filter("point >= low AND point < high")
        .select("slot", "source_no", F.floor(F.col("slot") / _STEP).alias("stretch"), F.lit(1).alias("one"))
    )
    return _offsets(placed, ["source_no"], "stretch", ["slot"], "one", "rank").select("slot", "source_no", "rank")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    most: int = 2,
    weights=WEIGHTS,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> DataFrame:
    """Words that the mix takes of each document.

    Returns ``id_col, source, size, source_size, target, taken, starts``: ``taken`` counts words
    with repeats, ``starts`` how often the mix begins the document (0 to ``most``).
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = written(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffled"),
        ),
        "document-sizes",
    )
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(per_source.select("source", "source_size"), share, most, weights)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no")
    targets = written(targets.select("*", number), "source-targets")
    wanted, sources = targets.agg(F.sum("target"), F.count("*")).first()
    slots = math.ceil((wanted or 0) / block_words)
    ranks = schedule(spark, targets.select("source_no", "target"), slots)

    groups = max(1, sizes.count() // _GROUP_ROWS)
    placed = sizes.join(
        F.broadcast(targets) if sources <= 100_000 else targets, sizes["source"].eqNullSafe(targets["source"])
    ).select("id", sizes["source"], "size", "shuffled", "source_no", "source_size", "target")
    filled = placed.filter("size > 0").withColumn("group", F.shiftrightunsigned("shuffled", 33) % groups)
    streams = _offsets(filled, ["source_no"], "group", ["shuffled", "id", "size"], "size", "offset")

    # Each time round the stream, a document lies in one or more blocks.
    begin = F.col("offset") + F.col("round") * F.col("source_size")
    parts = (
        streams.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .withColumn("begin", begin)
        .withColumn("end", F.col("begin") + F.col("size"))
        .withColumn(
            "rank",
            F.explode(
                F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
            ),
        )
    )
    low, high = F.col("rank") * block_words, (F.col("rank") + 1) * block_words
    words = F.least("end", high) - F.greatest("begin", low)
    used = F.col("slot").isNotNull()
    keys = ["id", "source", "size", "source_size", "target", "offset"]
    mixed = (
        parts.join(ranks, ["source_no", "rank"], "left")
        .groupBy(*keys)
        .agg(
            F.sum(F.when(used, words).otherwise(0)).alias("taken"),
            F.sum(F.when(used & (F.col("begin") >= low), 1).otherwise(0)).alias("starts"),
        )
        .drop("offset")
    )
    none = F.lit(0).cast("long")
    empty = placed.filter("size = 0").select(*keys[:-1], none.alias("taken"), none.alias("starts"))
    return mixed.unionByName(empty).withColumnRenamed("id", id_col)


def take_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Whole documents as often as the mix begins them; all columns are kept.

    Rows with equal ids are taken equally often.
    """
    times = mixed.groupBy(F.col(id_col).alias("_id")).agg(F.max("starts").alias("_times")).filter("_times > 0")
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    taken = rows.join(times, F.col("id").eqNullSafe(F.col("_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "_times"))).select("row.*")
