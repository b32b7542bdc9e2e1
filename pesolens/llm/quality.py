"""Document quality from text evidence and the record of its host and path.

A sparse logistic regression on hashed words and on simple measures of form gives each document a
probability.  Sites add what is known about them: summed over all documents, these probabilities
(and the given labels where there are any) are evidence about each host and each path.  A host's
rate is shrunk toward the global rate and a path's toward its host's, so a site with few documents
says little.  How far is learned: the less hosts differ, the more documents the global rate counts
for, and likewise for paths.  The document's posterior adds the log-odds by which its path differs
from the global rate to its own.

The regression is fitted on a bounded sample of ``SAMPLE_ROWS`` labelled rows per class; the site
rates cover all documents.  Null texts count as empty; null hosts and paths are values of their
own.  Without labels of both classes every document gets the global rate, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesolens.llm import ftrl
from pesolens.llm.storage import written
from pesolens.llm.word_arrays import PUNCTUATION, slices, split_words, text_buffer

SAMPLE_ROWS = 3000
# The learned strength of a prior stays between these numbers of documents.
LEAST_PRIOR, MOST_PRIOR = 1.0, 10_000.0
# Buckets of words, followed by places for the measures of form and a constant.
WORD_BUCKETS = 1 << 16
FEATURES = WORD_BUCKETS + 256
_FORMS = 10
_BYTE_KINDS = np.array([1 if chr(b).isalpha() or b > 127 else 2 if b in (10, 32) else 0 for b in range(256)])


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sparse features of each row: measures of form in coarse steps, then the words it has."""
    words = split_words(column, PUNCTUATION)
    hashed = (words.hashes() >> np.uint64(48)).astype(np.int64)
    data, offsets = text_buffer(column)
    kinds = _BYTE_KINDS[data]
    lines = data == 10
    for i in range(len(column)):
        a, b, c, d = offsets[i], offsets[i + 1], words.rows[i], words.rows[i + 1]
        size, count = max(1, b - a), max(1, d - c)
        own = np.unique(hashed[c:d])
        counts = np.bincount(kinds[a:b], minlength=3)
        text = data[a:b].tobytes()
        parts = text.split(b"\n")
        measures = [
            counts[1] / size, counts[0] / size, len(own) / count, len(set(parts)) / len(parts),
            min(1.0, size / count / 20), min(1.0, np.log1p(count) / 12), min(1.0, lines[a:b].sum() / count),
        ]
        steps = [WORD_BUCKETS + int(m * 20) + 21 * k for k, m in enumerate(measures)]
        at = np.concatenate([steps, own, [FEATURES - 1]])
        yield at, np.concatenate([np.ones(len(steps)), np.full(len(at) - len(steps) - 1, 1.0), [1.0]])


def fit_evidence(texts: DataFrame, known: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float] | None:
    """Learn from the ``text`` of labelled documents: weights, and the temperature of the scores.

    ``known`` has ``id`` and ``label`` (0 or 1).  About ``sample_rows`` ids of each label are drawn, so only
    their texts are gathered.
    """
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if set(counts) != {0, 1}:
        return None
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("label") == 1, sample_rows / counts[1]).otherwise(sample_rows / counts[0])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            at, values = zip(*features(batch.column(0)), strict=True)
            columns = [pa.array(at, pa.list_(pa.int64())), pa.array(values, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["at", "part", "label"])

    # The drawn ids are few whatever the number of labels, so they go to the texts.
    sample = texts.select("id", "text").join(F.broadcast(known.filter(place < share)), "id")
    sample = sample.dropDuplicates(["text"]).select("text", "label")
    rows = sample.mapInArrow(extract, "at array<long>, part array<double>, label int").toArrow()
    sparse = [(a.values.to_numpy(), v.values.to_numpy()) for a, v in zip(rows["at"], rows["part"], strict=True)]
    labels = rows["label"].to_numpy()
    if len(set(labels.tolist())) < 2:
        return None
    held = np.arange(len(labels)) % 5 == 0 if len(labels) > 10 else np.zeros(len(labels), bool)
    kept = np.flatnonzero(~held)
    weights = ftrl.train([sparse[i] for i in kept], labels[kept], 2, FEATURES, epochs=4, rate=0.3, l1=0.3, l2=0.1)
    scores = np.array([v @ weights[at] for at, v in sparse])
    warmth = ftrl.temperature(scores[held], labels[held])
    # The sample holds both classes about equally; the scores are moved to their true shares.
    drawn = np.log(max(1, (labels == 1).sum()) / max(1, (labels == 0).sum()))
    prior = np.log(counts[1] / counts[0]) - drawn
    return np.append(weights[:, 1] - weights[:, 0], prior), warmth


def _log_odds(p: F.Column) -> F.Column:
    return F.log(p / (1 - p))


def prior_strength(groups: DataFrame, good: str, documents: str, toward: F.Column) -> float:
    """How many documents the prior of a group counts for, learned from how far the groups' rates differ.

    Compares the spread of the rates around ``toward`` with what chance alone would give them: the more
    the groups truly differ, the less they are drawn together.
    """
    rate = F.col(good) / F.col(documents)
    spread, chance, total, count = groups.agg(
        F.sum(F.col(documents) * F.pow(rate - toward, 2)), F.sum(F.col(documents) * toward * (1 - toward)),
        F.sum(documents), F.count("*"),
    ).first()
    if not chance or total <= count:
        return MOST_PRIOR
    # The share of a label's variance that lies between groups; chance alone gives each group one unit of spread.
    between = (spread * total / chance - count) / (total - count)
    return float(np.clip(1 / max(between, 1e-9) - 1, LEAST_PRIOR, MOST_PRIOR))


def _site_rates(judged: DataFrame, name: str) -> tuple[DataFrame, float]:
    """``_host, _path, host_rate, path_rate`` from the beliefs about the documents, and the overall rate."""
    paths = judged.groupBy("host", "path").agg(F.sum(f"belief_{name}").alias("good"), F.count("*").alias("documents"))
    paths = written(paths, "path-evidence")
    total = paths.agg(F.sum("good"), F.sum("documents")).first()
    overall = min(1 - 1e-6, max(1e-6, total[0] / total[1])) if total[1] else 0.5
    hosts = paths.groupBy(F.col("host").alias("_host")).agg(
        F.sum("good").alias("host_good"), F.sum("documents").alias("host_documents")
    )

    def shrunk(groups: DataFrame, good: str, documents: str, toward: F.Column) -> F.Column:
        strength = prior_strength(groups, good, documents, toward)
        return (F.col(good) + strength * toward) / (F.col(documents) + strength)

    hosts = hosts.withColumn("host_rate", shrunk(hosts, "host_good", "host_documents", F.lit(overall)))
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    sites = sites.withColumn("path_rate", shrunk(sites, "good", "documents", F.col("host_rate")))
    return sites.select("_host", F.col("path").alias("_path"), "host_rate", "path_rate"), overall


def rate_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    path_col: str = "lang",
    label_cols: Sequence[str] = ("quality",),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Per document row: ``id_col``, and for each label a struct of ``evidence, host_rate, path_rate, posterior``.

    ``evidence`` is the text classifier's probability of label 1, ``posterior`` the one that also
    knows the site.  ``labels`` holds ``id_col`` and ``label_cols`` for some documents.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
        F.col(host_col).cast("string").alias("host"), F.col(path_col).cast("string").alias("path"),
    )
    known = labels.select(F.col(id_col).cast("long").alias("id"), *[F.col(c).cast("int") for c in label_cols])
    known = known.dropna(subset=["id"]).groupBy("id").agg(*[F.max(c).alias(c) for c in label_cols])
    models = [
        fit_evidence(rows, known.select("id", F.col(c).alias("label")).dropna(), sample_rows) for c in label_cols
    ]
    shared = rows.sparkSession.sparkContext.broadcast(models)
    names = [f"evidence_{c}" for c in label_cols]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = np.zeros((len(names), batch.num_rows))
            for i, (at, v) in enumerate(features(batch.column(1))):
                for k, model in enumerate(shared.value):
                    if model is not None:
                        scores[k, i] = v @ model[0][at] / model[1] + model[0][-1]
            chances = [pa.array(np.clip(1 / (1 + np.exp(-s)), 1e-6, 1 - 1e-6)) for s in scores]
            columns = [batch.column(0), batch.column(2), batch.column(3), *chances]
            yield pa.RecordBatch.from_arrays(columns, ["id", "host", "path", *names])

    kind = "id long, host string, path string, " + ", ".join(f"{n} double" for n in names)
    judged = written(rows.mapInArrow(judge, kind), "text-evidence")
    beliefs = [F.coalesce(F.col(c).cast("double"), F.col(f"evidence_{c}")).alias(f"belief_{c}") for c in label_cols]
    believed = judged.join(known, "id", "left").select("host", "path", *beliefs)

    rated = judged
    for c in label_cols:
        sites, overall = _site_rates(believed, c)
        same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
        evidence = F.col(f"evidence_{c}")
        odds = _log_odds(evidence) + _log_odds(F.col("path_rate")) - _log_odds(F.lit(overall))
        found = F.struct(
            evidence.alias("evidence"), "host_rate", "path_rate", (1 / (1 + F.exp(-odds))).alias("posterior")
        )
        rated = rated.join(sites, same).withColumn(c, found).drop("_host", "_path", "host_rate", "path_rate")
    return rated.select(F.col("id").alias(id_col), *label_cols)
