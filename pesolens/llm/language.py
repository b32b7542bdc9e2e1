"""Language identification from character n-grams.

A text becomes its letters, lower-cased, with one gap for each run of other characters.  Hashed
pairs and triples of these characters, weighted by term frequency and inverse document frequency,
feed a sparse multinomial logistic regression trained with follow-the-regularised-leader and
elastic-net penalties; a temperature fitted on held-out rows calibrates its probabilities.

Document frequencies cover all labelled rows; the regression is fitted on a bounded sample of
``sample_rows`` distinct texts per language.  Null texts and texts without a letter get ``und``
with score 0.  Without labelled rows every text is ``und``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesolens.llm import ftrl
from pesolens.llm.storage import short_batches
from pesolens.llm.word_arrays import slices

UNDETERMINED = "und"
FEATURES = 1 << 16
SAMPLE_ROWS = 1500
_ORDERS = {2: (0x9E3779B1, 0x85EBCA77), 3: (0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)}


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length: feature of each position, and where each row's features begin and end."""
    texts = [(t or "").lower() for t in column.to_pylist()]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    rows = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
    codes = np.where(letter, codes, 0)[keep]
    for n, factors in _ORDERS.items():
        count = max(0, len(codes) - n + 1)
        mixed = np.zeros(count, np.uint32)
        for k, factor in enumerate(factors):
            mixed += codes[k : k + count] * np.uint32(factor)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        yield mixed >> np.uint32(16), rows[:-1], np.maximum(rows[:-1], rows[1:] - n + 1)


@dataclass
class LanguageModel:
    """Feature weights (inverse document frequency included) of each language."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Scores per row and language, and the number of features of each row."""
        sums, counts = np.zeros((len(column), len(self.languages))), np.zeros(len(column), np.int64)
        for features, first, last in letter_ngrams(column):
            full = np.flatnonzero(last > first)
            if len(full):
                edges = np.stack([first[full], last[full]], axis=1).reshape(-1)
                for k, weights in enumerate(self.weights.T):
                    values = np.append(weights[features], 0.0)
                    sums[full, k] += np.add.reduceat(values, edges)[::2]
                counts += last - first
        return sums / np.maximum(counts, 1)[:, None], counts


def _document_frequencies(labelled: DataFrame) -> tuple[np.ndarray, int]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, bool)
        for batch in slices(batches, "text"):
            (pairs, a, b), (triples, c, d) = letter_ngrams(batch.column(0))
            for i in range(batch.num_rows):
                seen[pairs[a[i] : b[i]]] = True
                seen[triples[c[i] : d[i]]] = True
                total += seen
                seen[:] = False
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["feature", "documents"])

    found = labelled.select("text").mapInArrow(count, "feature long, documents long")
    with short_batches(labelled.sparkSession):
        rows = found.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(FEATURES, np.int64)
    out[rows["feature"].to_numpy()] = rows["documents"].to_numpy()
    return out, labelled.count()


def _sparse_rows(sample: DataFrame) -> pa.Table:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            orders = list(letter_ngrams(batch.column(0)))
            at, values = [], []
            for i in range(batch.num_rows):
                own = np.concatenate([features[first[i] : last[i]] for features, first, last in orders])
                found, times = np.unique(own, return_counts=True)
                at.append(found.astype(np.int32))
                values.append((times / max(1, len(own))).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32())), batch.column(1)],
                ["at", "part", "label"],
            )

    found = sample.select("text", "label").mapInArrow(count, "at array<int>, part array<float>, label string")
    with short_batches(sample.sparkSession):
        return found.toArrow()


def fit(labelled: DataFrame, text_col: str, label_col: str, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the rows of ``labelled`` with a text and a label."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna()
    # Copies of a text are drawn together and then count once, so the shares follow the distinct texts.
    distinct = rows.select("label", F.xxhash64("text")).distinct()
    per_label = {r["label"]: r["count"] for r in distinct.groupBy("label").count().collect()}
    languages = sorted(per_label)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), 1.0)
    frequencies, documents = _document_frequencies(rows)
    idf = np.log((1 + documents) / (1 + frequencies))
    share = F.lit(0.0)
    for label, count in per_label.items():
        share = F.when(F.col("label") == label, min(1.0, sample_rows / count)).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = _sparse_rows(rows.filter(place < share).dropDuplicates(["text"]))
    labels = np.array([languages.index(x) for x in sample["label"].to_pylist()], np.int64)
    features = []
    for at, part in zip(sample["at"], sample["part"], strict=True):
        at, part = at.values.to_numpy(), part.values.to_numpy()
        features.append((at, part * idf[at] * 10))
    held = np.arange(len(labels)) % 5 == 0
    kept = np.flatnonzero(~held) if len(labels) > 10 else np.arange(len(labels))
    weights = ftrl.train([features[i] for i in kept], labels[kept], len(languages), FEATURES)
    scores = np.array([v @ weights[at] for at, v in features]).reshape(len(labels), len(languages))
    warmth = ftrl.temperature(scores[held], labels[held]) if len(labels) > 10 else 1.0
    return LanguageModel(languages, (weights * idf[:, None] * 10).astype(np.float32), warmth)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the calibrated probability of that language) to all rows.

    Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Arrow columns can be cut without copying all texts of a batch into Python.
    @F.arrow_udf("lang_pred string, score double")
    def guess(texts: pa.Array) -> pa.Array:
        known = shared.value
        out = [pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))]
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            letters = np.array([any(map(str.isalpha, t or "")) for t in part.column(0).to_pylist()], bool)
            if known.languages:
                scores, _ = known.scores(part.column(0))
                chances = ftrl.softmax(scores / known.temperature)
                best = chances.argmax(axis=1)
                picked = np.where(letters, np.array(known.languages, object)[best], UNDETERMINED)
                score = np.where(letters, chances.max(axis=1), 0.0)
            else:
                picked, score = np.full(len(letters), UNDETERMINED, object), np.zeros(len(letters))
            columns = [pa.array(picked, pa.string()), pa.array(np.clip(score, 0, 1), pa.float64())]
            out.append(pa.StructArray.from_arrays(columns, ["lang_pred", "score"]))
        return pa.concat_arrays(out)

    rows = docs.select(F.struct("*").alias("row"), guess(text_col).alias("guess"))
    return rows.select(*[f"row.{c}" for c in docs.columns if c not in ("lang_pred", "score")], "guess.*")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", least_score: float = 0.3) -> DataFrame:
    """Documents whose language is told with at least ``least_score``; all columns are kept."""
    rows = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    found = predict(rows, model).filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score))
    return found.select("row.*")
