"""Hard negatives: rows of another label that score almost as high for an anchor as its positives do.

Each positive of an anchor opens a window of scores below its own.  Windows overlap, so the upper limits
of an anchor's positives split the scores into slots that do not.  Every block of rows keeps the best few
of each slot, and so does their union.  A window is a slot and all those below it: its answer is read from
the best of these slots, highest first, cut at the window's lower limit.

Vectors are arrays of whole numbers, labels are whole numbers, the score is the inner product.  Higher
scores come first, ties by smaller id.  Rows with a null id, label, vector or component, and vectors of
another length than most, take no part.  Rows with an anchor's own id are neither its positives nor its
negatives.  A repeated anchor row gets its own results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesolens.llm.fixed_point import matrix, of_common_length
from pesolens.llm.storage import written

# Every group of anchors meets every block of rows in one task, with so many scores held at a time.
ANCHORS_TOGETHER = 4096
BLOCK_ROWS = 8192
SCORES_HELD = 1 << 21
FOUND = "anchor long, slot int, id long, score long"


def _scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Exact inner products of a few anchors at a time with all rows."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float64 if most < 2.0**53 else np.int64
    turned, step = rows.T.astype(kind), max(1, SCORES_HELD // max(1, len(rows)))
    for at in range(0, len(anchors), step):
        yield at, (anchors[at : at + step].astype(kind) @ turned).astype(np.int64)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first, earlier positions first among equals."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.argsort(-scores[near], kind="stable")[:k]]


def _searched(
    anchors: DataFrame, rows: DataFrame, length: int, k: int, choose: Callable[..., Iterator[tuple[int, np.ndarray]]]
) -> DataFrame:
    """The ``k`` best rows of each slot of each anchor; ``choose`` names the rows that belong to a slot."""
    groups = max(1, -(-anchors.count() // ANCHORS_TOGETHER))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))

    def spread(df: DataFrame, own: str, of: int, other: str, others: int):
        placed = df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(of)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("part", "block")

    def meet(asked: pa.Table, known: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
        known = known.sort_by("id")
        ids, labels = known["id"].to_numpy(), known["label"].to_numpy()
        asked_ids, asked_labels = asked["id"].to_numpy(), asked["label"].to_numpy()
        limits = asked["limits"].to_pylist()
        vectors = (matrix(t["vector"].combine_chunks(), length) for t in (asked, known))
        for at, scores in _scores(*vectors):
            for i, own in enumerate(scores, at):
                same, other = labels == asked_labels[i], ids != asked_ids[i]
                for slot, rows_in_slot in choose(own, same, other, limits[i]):
                    kept = rows_in_slot[best(own[rows_in_slot], k)]
                    place = np.full((2, len(kept)), [[asked["row"][i].as_py()], [slot]])
                    found.append((place[0], place[1], ids[kept], own[kept]))
        columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
        return pa.table(columns, ["anchor", "slot", "id", "score"]).cast(
            pa.schema([("anchor", pa.int64()), ("slot", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])
        )

    left = spread(anchors, "part", groups, "block", blocks)
    found = left.cogroup(spread(rows, "block", blocks, "part", groups)).applyInArrow(meet, FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Positives are the ``positives`` best rows of the anchor's label.  Negatives of a positive are the
    ``negatives`` best rows of other labels that score at most as high as it, and at least
    ``least_percent`` % of that.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, with ranks from 1.
    """

    def usable(df: DataFrame) -> DataFrame:
        columns = F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label")
        whole = F.forall(vector_col, lambda x: x.isNotNull())
        return df.filter(whole).select(*columns, F.col(vector_col).alias("vector")).dropna()

    known, length = of_common_length(usable(rows), "vector")
    known = written(known.withColumn("row", F.monotonically_increasing_id()), "labelled-vectors")
    asked = usable(anchors).filter(F.size("vector") == length).withColumn("row", F.monotonically_increasing_id())
    asked = written(asked.withColumn("limits", F.array().cast("array<long>")), "anchor-vectors")

    def of_own_label(scores, same, other, limits):
        yield 0, np.flatnonzero(same & other)

    def by_slot(scores, same, other, limits):
        # Slot i reaches from limit i down to the next one, the last slot down to the lowest window's end.
        ends = [*limits[1:], -(-least_percent * limits[-1] // 100) - 1] if limits else []
        open_rows = np.flatnonzero(~same & other & (scores > ends[-1])) if limits else []
        for slot, (top, end) in enumerate(zip(limits, ends, strict=True)):
            inside = scores[open_rows]
            yield slot, open_rows[(inside <= top) & (inside > end)]

    found = written(_searched(asked, known, length, positives, of_own_label), "positives")
    # A negative score has no window: its lower limit lies above the upper one.
    limits = found.filter("score >= 0").groupBy("anchor").agg(F.sort_array(F.collect_set("score"), False).alias("limits"))
    limited = asked.drop("limits").join(limits.withColumnRenamed("anchor", "row"), "row")
    slots = _searched(limited, known, length, negatives, by_slot).groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("slot", "rank", "id", "score"))).alias("slots")
    )
    placed = found.filter("score >= 0").select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    placed = placed.join(limits, "anchor").join(slots, "anchor")
    slot = F.array_position("limits", F.col("positive_score")) - 1
    window = F.slice(F.filter("slots", lambda x: x["slot"] >= slot), 1, negatives)
    window = F.filter(window, lambda x: 100 * x["score"] >= least_percent * F.col("positive_score"))
    answers = placed.select("*", F.posexplode(window).alias("at", "negative"))
    return answers.join(asked.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        "positive_score",
        F.col("negative.score").alias("negative_score"),
    )
