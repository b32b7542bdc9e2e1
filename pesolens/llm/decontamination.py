"""Find and remove benchmark passages in training documents.

Texts are normalised to words (A-Z lower-cased; runs of ASCII letters, digits and non-ASCII
characters).  Every run of ``n`` words of a benchmark item is a window; a shorter item is one
window.  The windows are broadcast as a hash set, each task scans the words of its documents
against it, and every hit is verified word by word.

Null or empty texts have no words and no hits.  Repeated items count once.  An item without
an id still marks words, but is not listed.  Repeated document rows each get a result row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesolens.llm.storage import written
from pesolens.llm.word_arrays import PUNCTUATION, Words, ngrams, slices, split_words

WINDOW_WORDS = 13
# Windows broadcast at once (about 200 MB); a larger benchmark is scanned in several parts.
BROADCAST_WINDOWS = 1_000_000


def _phrase(words: Words, first: int, count: int) -> bytes:
    spans = zip(words.starts[first : first + count], words.ends[first : first + count], strict=True)
    return b" ".join([words.data[a:b].tobytes().lower() for a, b in spans])


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, n: int) -> DataFrame:
    """Distinct windows of all items: ``item string, size int, hash long, phrase binary``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column(1), PUNCTUATION)
            hashes, items = words.hashes(), batch.column(0).to_pylist()
            rows = []
            for i, item in enumerate(items):
                first, last = int(words.rows[i]), int(words.rows[i + 1])
                size = min(n, last - first)
                if size:
                    found, at = ngrams(hashes[first:last], np.array([0, last - first]), size)
                    rows += [
                        {"item": item, "size": size, "hash": h, "phrase": _phrase(words, first + a, size)}
                        for h, a in zip(found.view(np.int64).tolist(), at.tolist(), strict=True)
                    ]
            yield pa.RecordBatch.from_pylist(rows, schema=kind)

    kind = pa.schema([("item", pa.string()), ("size", pa.int32()), ("hash", pa.int64()), ("phrase", pa.binary())])
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return items.mapInArrow(cut, "item string, size int, hash long, phrase binary").distinct()


class WindowSet:
    """Hash set of windows with a small bit table in front that turns most words away."""

    def __init__(self, table: pa.Table):
        self.items: dict[bytes, list[str | None]] = defaultdict(list)
        hashes: dict[int, set[int]] = defaultdict(set)
        for item, size, value, phrase in zip(*(c.to_pylist() for c in table.columns), strict=True):
            self.items[phrase].append(item)
            hashes[size].add(value)
        self.by_size = []
        for size, values in sorted(hashes.items()):
            known = np.sort(np.array(list(values), np.int64).view(np.uint64))
            shift = np.uint64(64 - max(16, (16 * len(known)).bit_length()))
            gate = np.zeros(1 << (64 - int(shift)), bool)
            gate[known >> shift] = True
            self.by_size.append((size, known, shift, gate))

    def scan(self, words: Words) -> Iterator[tuple[int, int, int, list[str | None]]]:
        """Verified hits: row, first word, number of words, items."""
        hashes, rows = words.hashes(), words.rows
        for size, known, shift, gate in self.by_size:
            found, at = ngrams(hashes, rows, size)
            maybe = np.flatnonzero(gate[found >> shift])
            near = known[np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)]
            for first in at[maybe[near == found[maybe]]].tolist():
                if items := self.items.get(_phrase(words, first, size)):
                    row = int(np.searchsorted(rows, first, "right")) - 1
                    yield row, first - int(rows[row]), size, items


_FOUND = "id long, n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def _scan_documents(docs: DataFrame, windows: pa.Table) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    kind = pa.schema(
        [
            ("id", pa.int64()), ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            ("items", pa.list_(pa.string())),
        ]
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WindowSet(shared.value)
        for batch in slices(batches, "text"):
            words = split_words(batch.column(1), PUNCTUATION)
            spans, items = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
            for row, first, size, names in known.scan(words):
                own = spans[row]
                if own and own[-1]["first"] <= first <= own[-1]["last"]:
                    own[-1]["last"] = max(own[-1]["last"], first + size)
                else:
                    own.append({"first": first, "last": first + size})
                items[row].update(x for x in names if x is not None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.diff(words.rows)), pa.array(spans, kind.field(2).type),
                    pa.array([sorted(x) for x in items], kind.field(3).type),
                ],
                schema=kind,
            )

    return docs.mapInArrow(scan, _FOUND)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = WINDOW_WORDS,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """Per document: ``id_col, n_words, n_hit, items, spans``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` lists the ids of the
    benchmark items found (sorted as strings), and ``spans`` the runs of hit words (first, last
    exclusive), which may touch or overlap.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    windows = written(benchmark_windows(benchmark, item_col, item_text_col, n), "benchmark-windows")
    parts = max(1, -(-windows.count() // broadcast_windows))
    if parts > 1:
        # The scans of a document row are put together by a key of its own, as ids may be null or repeated.
        keyed = written(texts.withColumn("row", F.monotonically_increasing_id()), "keyed-texts")
        texts = keyed.select(F.col("row").alias("id"), "text")
    scans = [
        _scan_documents(texts, windows.filter(F.pmod("hash", F.lit(parts)) == k).toArrow()) for k in range(parts)
    ]
    found = scans[0]
    if parts > 1:
        for other in scans[1:]:
            found = found.unionAll(other)
        found = found.groupBy("id").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        found = found.withColumnRenamed("id", "row").join(keyed.select("row", "id"), "row")
    hit_words = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"] - 1)))
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size(F.array_distinct(hit_words)).cast("long").alias("n_hit"),
        "items",
        "spans",
    )


def is_contaminated(min_percent: int = 5) -> F.Column:
    """Whether at least ``min_percent`` of a document's words are hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Documents without those that :func:`is_contaminated` tells out; all columns are kept."""
    found = find_contamination(docs, benchmark, id_col, **options)
    bad = found.filter(is_contaminated()).select(F.col(id_col).alias("id")).distinct()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.struct("*").alias("row"))
    return rows.join(bad, "id", "left_anti").select("row.*")


def remove_spans(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with the hit words cut out of their texts, up to the next kept word."""
    kind = docs.schema[text_col].dataType

    @F.pandas_udf(kind)
    def cut(texts, spans):
        out = []
        for text, runs in zip(texts, spans, strict=True):
            if text is not None and runs is not None and len(runs):
                words = split_words(pa.array([text]), PUNCTUATION)
                begins, keep = [*words.starts.tolist(), len(words.data)], np.ones(len(words.data), bool)
                for run in runs:
                    keep[begins[run["first"]] : begins[run["last"]]] = False
                text = words.data[keep].tobytes().decode()
            out.append(text)
        return texts.__class__(out, dtype=object)

    hits = found.filter("n_hit > 0").select(F.col(id_col).alias("id"), "spans")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.struct("*").alias("row"))
    joined = rows.join(hits, "id", "left").withColumn("clean", cut(f"row.{text_col}", "spans"))
    return joined.select(*[F.col("clean" if c == text_col else f"row.{c}").alias(c) for c in docs.columns])
