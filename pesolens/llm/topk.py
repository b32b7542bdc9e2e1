"""Exact top-k search by inner product with the threshold algorithm.

Vectors become integers, ``floor(scale * x)``.  Candidates are spread over blocks, and queries
over groups; every block meets every group in one task.  There, each dimension has its candidates
in order of value.  The lists are read from both ends in step, for many queries at once.  Candidates that
turn up are scored in full, and a query stops when the score that an unseen candidate could still
reach lies below its k-th best one.

Vectors that are null, hold null or non-finite components, or have another length than most take no
part.  Ties go to the smaller id; repeated ids are separate candidates, except for a query
with that id.  Repeated query rows each get their own matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pesolens.llm.fixed_point import fixed_point, matrix, of_common_length
from pesolens.llm.storage import written

BLOCK_ROWS = 8192
QUERY_ROWS = 4096
SCALE = 256
# Positions read of each end of all lists before the first check of the bound; then eight times as many.
FIRST_DEPTH = 8
# Queries that are answered together.
TOGETHER = 128


class SortedLists:
    """The candidates of one block with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.largest = ids, float(np.abs(vectors).max(initial=0))
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, axis=0)
        # A candidate turns up at the depth of its best place in any list, from either end.
        places = np.empty_like(order)
        np.put_along_axis(places, order, np.arange(len(ids))[:, None], axis=0)
        depths = np.minimum(places, len(ids) - 1 - places).min(axis=1, initial=len(ids))
        self.by_depth = np.argsort(depths, kind="stable")
        self.depths, self.vectors = depths[self.by_depth], vectors[self.by_depth]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of the ``k`` best candidates, best first."""
        # Doubles hold products exactly up to 2**53 and are multiplied much faster.
        exact = self.largest * float(np.abs(queries).max(initial=0)) * max(1, queries.shape[1]) < 2.0**53
        kind = np.float64 if exact else np.int64
        queries, vectors, ids = queries.astype(kind), self.vectors.astype(kind), self.ids[self.by_depth]
        found = [(np.zeros(0, np.int64), np.zeros(0, kind))] * len(queries)
        active, start, depth = np.arange(len(queries)), 0, FIRST_DEPTH
        while len(active) and start < len(ids):
            end = int(np.searchsorted(self.depths, depth))
            scores = queries[active] @ vectors[start:end].T
            top, bottom = self.values[max(0, len(ids) - 1 - depth)], self.values[min(len(ids) - 1, depth)]
            bounds = np.maximum(queries[active], 0) @ top.astype(kind) + np.minimum(queries[active], 0) @ bottom.astype(kind)
            going = []
            for i, own, bound in zip(active, scores, bounds, strict=True):
                best_ids, best = found[i]
                others = np.flatnonzero(ids[start:end] != query_ids[i])
                own = own[others]
                near = np.flatnonzero(own >= np.partition(own, -k)[-k]) if len(own) > k else np.arange(len(own))
                best_ids, best = np.concatenate([best_ids, ids[start:end][others[near]]]), np.concatenate([best, own[near]])
                keep = np.lexsort((best_ids, -best))[:k]
                found[i] = best_ids[keep], best[keep]
                if len(keep) < k or best[keep[-1]] <= bound:
                    going.append(i)
            active, start, depth = np.array(going, np.int64), end, depth * 8
        return [(i, s.astype(np.int64)) for i, s in found]


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query.

    Returns ``query_id, rank`` (from 1), the candidate's ``id_col`` and ``score``.  A candidate
    with the query's own id is left out.
    """

    def whole(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), fixed_point(vector_col, scale).alias("vector")).dropna()

    known, length = of_common_length(whole(candidates), "vector")
    rows = written(known.withColumn("row", F.monotonically_increasing_id()), "integer-vectors")
    asked = whole(queries).filter(F.size("vector") == length).withColumn("row", F.monotonically_increasing_id())
    asked = written(asked, "query-vectors")
    blocks, groups = max(1, -(-rows.count() // block_rows)), max(1, -(-asked.count() // QUERY_ROWS))

    def spread(df: DataFrame, own: str, of: int, other: str, others: int):
        own_part = F.pmod(F.xxhash64("row"), F.lit(of)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("*", own_part, every).groupBy("block", "part")

    def meet(asked: pa.Table, known: pa.Table) -> pa.Table:
        columns = [[np.zeros(0, np.int64)] for _ in range(4)]
        if asked.num_rows and known.num_rows:
            vectors = [matrix(t["vector"].combine_chunks(), length) for t in (asked, known)]
            lists = SortedLists(known["id"].to_numpy(), vectors[1])
            numbers, query_ids = asked["row"].to_numpy(), asked["id"].to_numpy()
            for at in range(0, len(query_ids), TOGETHER):
                own = slice(at, at + TOGETHER)
                for i, (ids, scores) in enumerate(lists.search(query_ids[own], vectors[0][own], k), at):
                    found = np.full(len(ids), numbers[i]), np.full(len(ids), query_ids[i]), ids, scores
                    for column, part in zip(columns, found, strict=True):
                        column.append(part)
        return pa.table([np.concatenate(c) for c in columns], ["row", "query_id", "id", "score"])

    left, right = spread(asked, "part", groups, "block", blocks), spread(rows, "block", blocks, "part", groups)
    near = left.cogroup(right).applyInArrow(meet, "row long, query_id long, id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (
        near.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
