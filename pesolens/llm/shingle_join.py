"""Link documents whose sets of word shingles overlap, exactly.

The Jaccard similarity of two sets can only reach the threshold if their overlap is large, which
gives filters, each cheaper than comparing the sets:

1. With the shingles of all documents in one order, similar sets share one of their first few.
   Documents with a common early shingle form a block.  Shingles that many documents have come
   last in that order, so common passages form no large blocks.
2. Shingles are hashed into ``GROUPS`` groups, and a document becomes the point of its group
   counts.  The overlap of two sets is at most the sum of the smaller coordinates of their points.
   Each block is searched with an R-tree over these points: a page of points is opened only if the
   bound holds for its upper corner.  A large block is cut into pieces, and every two pieces meet in
   a search of their own, so no task holds a whole large block.
3. Every set has a bit map with at least as many bits as shingles.  A bit that only one of two maps has
   stands for a shingle that only one set has, which tells most long texts apart.
4. The pairs that are left are verified on their shingle sets, made anew from the texts, which take half
   the room.

In the last two steps, pairs with a common document meet around it, so its data moves once and not once
a pair.

Only links between documents that are not connected yet matter for the result.  So each document
first tries its closest partners, and the search for further pairs skips those already connected.

Equal sets are one node of this search.  Null texts and texts without words are linked to nothing.
Rows with equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesolens.llm.storage import short_batches, written
from pesolens.llm.word_arrays import mix, ngrams, slices, split_words
from pesolens.operators.components import connected_components
from pesolens.sources.work_tables import drop

GROUPS = 64
PAGE = 32
# Documents of a block that are searched together; a larger block is cut into pieces of about this size.
PIECE_ROWS = 1024
# Candidate pairs held at a time.
PAIRS_HELD = 100_000
# Pairs around one document that are verified together.
PAIRS_TOGETHER = 2000
# A shingle in at least this many documents is frequent; so many frequent ones are told to all tasks.
FREQUENT = 32
FREQUENT_LISTED = 500_000


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each row, in order; fewer words than a shingle has are one shingle."""
    found = split_words(column)
    hashes, rows = found.hashes(), found.rows
    shingles, at = ngrams(hashes, rows, words)
    edges = np.searchsorted(at, rows)
    out = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    for i in np.flatnonzero((np.diff(rows) > 0) & (np.diff(rows) < words)):
        count = int(rows[i + 1] - rows[i])
        out[i] = ngrams(hashes[rows[i] : rows[i + 1]], np.array([0, count]), count)[0].view(np.int64)
    return out


def needed_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Least overlap of two sets with this sum of sizes and a similarity of ``percent``."""
    return -(-percent * sizes // (100 + percent))


def packed_points(counts: np.ndarray) -> list[bytes]:
    """Group counts in one byte each, rounded up in the unit that the first four bytes give.

    Rounding up keeps a sum of smaller coordinates from falling below the true overlap.
    """
    units = -(-counts.max(axis=1, initial=1) // 255)
    rounded = -(-counts // units[:, None])
    return [u.tobytes() + c.tobytes() for u, c in zip(units.astype("<u4"), rounded.astype(np.uint8), strict=True)]


def unpacked_points(points: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(points), np.uint8).reshape(-1, GROUPS + 4)
    units = np.ascontiguousarray(rows[:, :4]).view("<u4").astype(np.int32)
    return rows[:, 4:] * units


def bit_map(shingles: np.ndarray) -> bytes:
    """The size of a set and a map with a bit for each remainder of its shingles, a power of two of them."""
    bits = np.zeros(max(64, 1 << max(0, len(shingles) - 1).bit_length()), bool)
    bits[shingles.view(np.uint64) & np.uint64(len(bits) - 1)] = True
    return np.int64(len(shingles)).tobytes() + np.packbits(bits, bitorder="little").tobytes()


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two bit maps (as unsigned 64-bit words, the size first) leave room for the needed overlap."""
    (size_a, a), (size_b, b) = (int(a[0]), a[1:]), (int(b[0]), b[1:])
    words = min(len(a), len(b))
    # A larger map is folded: its remainders are taken again.
    a, b = (np.bitwise_or.reduce(x.reshape(-1, words), axis=0) for x in (a, b))
    only_a, only_b = int(np.bitwise_count(a & ~b).sum()), int(np.bitwise_count(b & ~a).sum())
    return min(size_a - only_a, size_b - only_b) >= needed_overlap(size_a + size_b, percent)


def is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets are similar enough."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def frequent_shingles(texts: DataFrame, words: int) -> pa.Table:
    """The commonest shingles with their counts; each part of the data reports those it has repeatedly."""

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            found, counts = np.unique(np.concatenate(shingle_sets(batch.column(0), words)), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(counts[often])], ["shingle", "count"])

    counts = texts.select("text").mapInArrow(repeated, "shingle long, count long").groupBy("shingle")
    common = counts.agg(F.sum("count").alias("count")).filter(F.col("count") >= FREQUENT)
    with short_batches(texts.sparkSession):
        return common.orderBy(F.desc("count"), "shingle").limit(FREQUENT_LISTED).toArrow().sort_by("shingle")


def sketches(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``id, size, set_id`` (a digest of the set), its early shingles, its point and its bit map."""
    frequent = frequent_shingles(texts, words)
    order = np.lexsort((frequent["shingle"].to_numpy(), frequent["count"].to_numpy()))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    shared = texts.sparkSession.sparkContext.broadcast((frequent["shingle"].to_numpy(), ranks))

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        gate = np.zeros(1 << 22, bool)
        gate[known.view(np.uint64) >> np.uint64(42)] = True
        for batch in slices(batches, "text"):
            sizes, digests, early, points, maps = [], [], [], [], []
            for own in shingle_sets(batch.column(1), words):
                plain = own.view(np.uint64)
                sizes.append(len(own))
                digests.append(plain.sum(dtype=np.uint64) ^ mix(np.bitwise_xor.reduce(plain, keepdims=True))[0])
                count = len(own) + (-percent * len(own) // 100) + 1
                maybe = gate[plain >> np.uint64(42)]
                if len(known) and maybe.any():
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    common = maybe & (known[at] == own)
                    late = at[common]
                    first = own[~common][:count]
                    if len(first) < count:
                        rest = known[late[np.argsort(rank[late])]]
                        first = np.concatenate([first, rest[: count - len(first)]])
                else:
                    first = own[:count]
                early.append(first if len(own) else own)
                maps.append(bit_map(own))
                points.append(np.bincount((plain >> np.uint64(7)) % GROUPS, minlength=GROUPS))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(digests, np.uint64).view(np.int64)),
                    pa.array(early, pa.list_(pa.int64())), pa.array(packed_points(np.array(points)), pa.binary()),
                    pa.array(maps, pa.binary()),
                ],
                ["id", "size", "set_id", "early", "point", "bits"],
            )

    return texts.mapInArrow(sketch, "id long, size long, set_id long, early array<long>, point binary, bits binary")


class PointTree:
    """An R-tree over the points of one block: pages of points of like size with their upper corners."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.points, self.sizes, self.percent = points, sizes, percent
        self.order = np.argsort(sizes, kind="stable")
        begins = np.arange(0, len(sizes), PAGE)
        self.corners = np.maximum.reduceat(points[self.order], begins, axis=0)
        self.smallest = sizes[self.order][begins]
        self.largest = np.maximum.reduceat(sizes[self.order], begins)

    def search(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Points that may be similar to point ``i``, and the bounds of their overlaps."""
        size, point = self.sizes[i], self.points[i]
        least = needed_overlap(size + self.smallest, self.percent)
        bound = np.minimum(self.corners, point).sum(axis=1)
        fits = (100 * self.largest >= self.percent * size) & (100 * size >= self.percent * self.smallest)
        pages = np.flatnonzero(fits & (bound >= least))
        at = (pages[:, None] * PAGE + np.arange(PAGE)).ravel()
        near = self.order[at[at < len(self.order)]]
        bounds = np.minimum(self.points[near], point).sum(axis=1)
        good = (bounds >= needed_overlap(size + self.sizes[near], self.percent)) & (near != i)
        return near[good], bounds[good]


def _small_blocks(starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within blocks of at most one page, some thousands at a time."""
    for length in np.unique(lengths):
        first, second = np.triu_indices(length, 1)
        step = max(1, 50_000 // len(first))
        own = starts[lengths == length]
        for at in range(0, len(own), step):
            base = own[at : at + step, None]
            yield (base + first).ravel(), (base + second).ravel()


def meetings(blocks: DataFrame, piece_rows: int) -> DataFrame:
    """Rows of ``blocks`` once for each search they take part in: ``meeting`` and ``side`` are added.

    A block of up to ``piece_rows`` documents is one meeting.  Of a larger one, each piece has a
    meeting of its own (side 0) and one with each other piece, where only documents of different
    sides (1 and 2) are compared.  So every two documents of a block are compared once.
    """
    large = blocks.groupBy("shingle").agg(F.count("*").alias("n")).filter(F.col("n") > piece_rows)
    pieces = large.select("shingle", F.ceil(F.col("n") / piece_rows).alias("pieces"))
    rows = blocks.join(pieces, "shingle", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("id"), "pieces"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    side = F.when(F.col("piece") == F.col("other"), 0).when(F.col("piece") < F.col("other"), 1).otherwise(2)
    meeting = F.xxhash64("shingle", F.least("piece", "other"), F.greatest("piece", "other"))
    return rows.select(*blocks.columns, meeting.alias("meeting"), side.alias("side"))


def _near_pairs(table: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of unconnected documents of a meeting that may be similar, and bounds of their overlaps."""
    keys, sizes, groups, sides = (table[c].to_numpy() for c in ("meeting", "size", "component", "side"))
    points = unpacked_points(table["point"].to_pylist())
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    starts, lengths = edges[:-1], np.diff(edges)
    small = (lengths > 1) & (lengths <= PAGE)
    for i, j in _small_blocks(starts[small], lengths[small]):
        low, high = np.minimum(sizes[i], sizes[j]), np.maximum(sizes[i], sizes[j])
        apart = (groups[i] != groups[j]) & ((sides[i] == 0) | (sides[i] != sides[j]))
        fits = np.flatnonzero(apart & (100 * low >= percent * high))
        i, j = i[fits], j[fits]
        bounds = np.minimum(points[i], points[j]).sum(axis=1)
        good = bounds >= needed_overlap(sizes[i] + sizes[j], percent)
        yield i[good], j[good], bounds[good]
    for start, length in zip(starts[lengths > PAGE], lengths[lengths > PAGE], strict=True):
        own = slice(start, start + length)
        tree = PointTree(points[own], sizes[own], percent)
        for i in range(length):
            near, bounds = tree.search(i)
            other = (near < i) & (groups[own][near] != groups[start + i])
            other &= (sides[start + i] == 0) | (sides[own][near] != sides[start + i])
            yield np.full(other.sum(), start + i), start + near[other], bounds[other]


def _gathered(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """The same pairs, about ``PAIRS_HELD`` at a time."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part[0])
        if count >= PAIRS_HELD:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held, count = [], 0
    if count:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def candidate_pairs(blocks: DataFrame, percent: int, pick: str) -> DataFrame:
    """Pairs ``a, b`` of unconnected documents in a common block that may be similar.

    ``blocks`` has ``shingle, id, size, point, component``.  With ``pick`` ``first`` or ``closest``
    each document gets one partner: that with the smallest id or with the closest point.  With
    ``every`` it gets all of them.
    """
    kind = pa.schema([("id", pa.int64()), ("partner", pa.int64()), ("distance", pa.float64())])

    def batch_of(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, kind, strict=True)], schema=kind)

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, sizes = table["id"].to_numpy(), table["size"].to_numpy()
        # The best partner of each row so far; the best of all meetings is found by grouping.
        nearest, partner = np.full(len(ids), np.inf), np.zeros(len(ids), np.int64)
        for i, j, bounds in _gathered(_near_pairs(table, percent)):
            distance = -bounds / (sizes[i] + sizes[j])
            if pick == "every":
                yield batch_of(ids[i], ids[j], distance)
                continue
            at, other = np.concatenate([i, j]), ids[np.concatenate([j, i])]
            distance = np.tile(distance, 2) if pick == "closest" else other.astype(float)
            order = np.lexsort((other, distance, at))
            best = order[np.diff(at[order], prepend=-1) != 0]
            at, other, distance = at[best], other[best], distance[best]
            better = (distance < nearest[at]) | ((distance == nearest[at]) & (other < partner[at]))
            nearest[at[better]], partner[at[better]] = distance[better], other[better]
        if pick != "every":
            found = np.flatnonzero(nearest < np.inf)
            yield batch_of(ids[found], partner[found], nearest[found])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            # The last meeting of a batch may go on in the next one.
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield from pairs(pa.Table.from_batches([*kept, batch.slice(0, cut)]))
                kept = []
            elif kept and len(keys) and kept[-1].column(0)[-1].as_py() != keys[0]:
                yield from pairs(pa.Table.from_batches(kept))
                kept = []
            kept.append(batch.slice(cut))
        if kept:
            yield from pairs(pa.Table.from_batches(kept))

    found = (
        meetings(blocks, PIECE_ROWS)
        .select("meeting", "side", "id", "size", "component", "point")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(search, "id long, partner long, distance double")
    )
    if pick != "every":
        found = found.groupBy("id").agg(F.min_by("partner", F.struct("distance", "partner")).alias("partner"))
    return found.select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct()


def compared(
    pairs: DataFrame, rows: DataFrame, unpack: Callable[[pa.Array], list[np.ndarray]], fits: Callable[..., bool]
) -> DataFrame:
    """Those of the pairs ``a, b`` that fit by what ``rows`` (``id, data``) hold of both.

    The data of b moves to that of a.  A document with many partners is copied to several tasks.
    """
    centres = pairs.groupBy(F.col("a").alias("id")).agg(F.ceil(F.count("*") / PAIRS_TOGETHER).alias("parts"))
    partners = pairs.join(centres.withColumnRenamed("id", "a"), "a").select(
        F.col("b").alias("id"), F.col("a").alias("centre"), F.pmod(F.xxhash64("b"), "parts").alias("part")
    )
    centres = rows.join(centres, "id").select(
        F.col("id").alias("centre"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.lit(None).cast("long").alias("id"), "data",
    )
    together = centres.unionByName(rows.join(partners, "id").select("centre", "part", "id", "data"))
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around, key = [], None
        for batch in slices(batches, "data"):
            good = []
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for (centre, part, other), own in zip(keys, unpack(batch.column(3)), strict=True):
                if other is None:
                    # A repeated id has several rows, and each may be the similar one.
                    around = [*around, own] if key == (centre, part) else [own]
                    key = (centre, part)
                elif any(fits(known, own) for known in around):
                    good.append((centre, other))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*good)] or [[], []], schema=kind)

    return (
        together.repartition("centre", "part")
        .sortWithinPartitions("centre", "part", F.asc_nulls_first("id"))
        .select("centre", "part", "id", "data")
        .mapInArrow(compare, "a long, b long")
    )


def verified(pairs: DataFrame, bits: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose texts have similar enough sets."""
    likely = compared(
        pairs, bits, lambda column: [np.frombuffer(x, np.uint64) for x in column.to_pylist()],
        lambda a, b: may_be_similar(a, b, percent),
    )
    likely = written(likely.distinct(), "likely-pairs")
    found = compared(
        likely, texts.withColumnRenamed("text", "data"), lambda column: shingle_sets(column, words),
        lambda a, b: is_similar(a, b, percent),
    )
    found = written(found, "links")
    drop(likely)
    return found


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Per document: ``id_col, n_shingles, component_id``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``percent`` %; ``component_id`` is the smallest id that links lead to.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sketched = written(sketches(texts, words, percent), "shingle-sketches")
    nodes = (
        sketched.filter("size > 0").groupBy("size", "set_id").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    members = nodes.filter("copies > 1").join(sketched.select("id", "size", "set_id"), ["size", "set_id"])
    copies = written(members.filter("id <> node").select("id", "node"), "equal-sets")

    single = sketched.filter("size > 0").join(copies.select("id"), "id", "left_anti")
    early = single.select("id", F.explode("early").alias("shingle"))
    shared = early.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1").select("shingle")
    blocks = written(early.join(shared, "shingle").join(single.select("id", "size", "point"), "id"), "shingle-blocks")
    bits = written(single.select("id", F.col("bits").alias("data")), "bit-maps")
    sizes = written(sketched.groupBy("id").agg(F.max("size").alias("n_shingles")), "shingle-counts")
    drop(sketched)

    links, parts, open_blocks = None, [copies], blocks.withColumn("component", F.col("id"))
    for pick in ("first", "closest", "every"):
        if links is not None:
            # Blocks within one component have nothing left to find, nor do documents without candidates.
            known = connected_components(links).withColumnRenamed("component", "known")
            labelled = blocks.join(found_ids, "id").join(known, "id", "left")
            labelled = labelled.withColumn("component", F.coalesce("known", "id")).drop("known")
            mixed = labelled.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"))
            open_blocks = written(labelled.join(mixed.filter("x <> y").select("shingle"), "shingle"), "open-blocks")
        pairs = written(candidate_pairs(open_blocks, percent, pick), "candidate-pairs")
        if links is None:
            found_ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
        else:
            drop(open_blocks)
        found = verified(pairs, bits, texts, words, percent)
        drop(pairs)
        parts.append(found)
        links = found if links is None else links.unionByName(found)
    drop(blocks, bits, found_ids)

    whole = connected_components(links.unionByName(copies.select(F.col("id").alias("a"), F.col("node").alias("b"))))
    drop(*parts)
    return sizes.join(whole, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Documents without those linked to one with a smaller id; all columns are kept.

    Of rows with equal ids one stays.  Rows without an id stay as they are.
    """
    first = link_documents(docs, id_col, **options).filter(F.col(id_col) == F.col("component_id"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.struct("*").alias("row"))
    kept = rows.join(first.select(F.col(id_col).alias("id")), "id", "left_semi").dropDuplicates(["id"])
    return kept.unionByName(rows.filter("id IS NULL")).select("row.*")
