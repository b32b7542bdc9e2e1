"""A Katz backoff language model over words, counted and evaluated as partitioned tables.

Words are runs of non-space characters with A-Z lower-cased; every text ends with an end token.
All words and all runs of up to ``order`` words are counted, however rare they are.

* ``P(w) = (c(w) + 0.5) / (N + 0.5 (V + 1))``, with one share for all unseen words;
* ``P(w | h) = d(c) c(h, w) / c(h)`` for a run seen ``c`` times, with Good-Turing discounts ``d``;
* ``P(w | h) = a(h) P(w | h')`` otherwise, where ``h'`` is ``h`` without its first word and ``a(h)``
  makes the probabilities after ``h`` sum to 1.  An unseen ``h`` has ``a(h) = 1``.

At least half an occurrence of each context is left for words not seen after it.

All runs of two or more tokens with the same word before the last token meet in one part, with all
that their probabilities depend on but the counts of single words.  So each token of a text travels
once, in packed columns, and its part both learns from it and scores it.  The parts are worked off
in a few turns, and the files of a turn are freed before the next.  A word that fills several parts
is divided by the word before it, and each of its parts is told how often its pairs occur.

Null texts count as empty and consist of the end token.  Rows with equal ids are scored together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pesolens.llm.storage import written
from pesolens.llm.word_arrays import mix, slices, split_words

ORDER = 3
COMMON_RUNS = 1 << 18
PART_TOKENS = 1 << 20
TURNS = 3
# Up to so many keys are searched one by one.
FEW_KEYS = 1 << 10
# Counts above this are trusted as they are.
TRUSTED = 5
# Stand for the two ends of a text among the word hashes.
BEGIN_HASH, END_HASH = mix(np.array([0xBE6, 0xE0D], np.uint64))
_CHAIN = np.uint64(0xC2B2AE3D27D4EB4F)
_SLICE = 4 << 20
# What is known of a token's text.
_LEARN, _ASKED, _NO_ID, _DIVIDED = 1, 2, 4, 8


def joined_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a run from the hashes of two parts of it."""
    return mix(context * _CHAIN + word)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, their rows and their places there; place 0 is the beginning of a text."""
    words = split_words(column)
    ends = np.stack([words.rows[:-1], words.rows[1:]], axis=1).ravel()
    tokens = np.insert(words.hashes(), ends, np.tile([BEGIN_HASH, END_HASH], len(column)))
    sizes = np.diff(words.rows) + 2
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return tokens, np.repeat(np.arange(len(column)), sizes), place


def _contexts(tokens: np.ndarray, place: np.ndarray, at: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1 to ``longest`` tokens before each position ``at``; 0 where its text has fewer."""
    found = [tokens[at - 1]]
    for n in range(2, longest + 1):
        found.append(np.where(place[at] >= n, joined_hash(found[-1], tokens[at - n]), np.uint64(0)))
    return found


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order with equal keys side by side, and where each key starts in it."""
    # Numbers sort much faster than an order of them, so the position takes the place of the low bits.
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys.view(np.uint64) & ~low
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= low
    order = order.view(np.int64)
    ranked = keys[order]
    new = ranked[1:] != ranked[:-1]
    if ((ranked[1:] ^ ranked[:-1])[new].view(np.uint64) <= low).any():
        # Different keys that agree in the other bits may be mixed up.
        order = np.argsort(keys)
        ranked = keys[order]
        new = ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(np.append(True, new)[: len(keys)])


def _find(keys: np.ndarray, asked: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each asked key among sorted ones, 0 if it is missing, and whether it is there."""
    if not len(keys):
        return np.zeros(len(asked), values.dtype), np.zeros(len(asked), bool)
    if len(keys) > FEW_KEYS and len(asked) > FEW_KEYS:
        # Each distinct key is looked up once, and near ones after each other.
        order, starts = _groups(asked)
        near = np.empty(len(asked), np.int64)
        near[order] = np.repeat(np.searchsorted(keys, asked[order[starts]]), np.diff(np.append(starts, len(asked))))
    else:
        near = np.searchsorted(keys, asked)
    near = np.minimum(near, len(keys) - 1)
    found = keys[near] == asked
    return np.where(found, values[near], 0), found


def _packed(part: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each part, with its entries of each column as one binary value."""
    if not len(part):
        return
    part = part.astype(np.min_scalar_type(int(part.max())))
    order = np.argsort(part, kind="stable")
    ranked = part[order]
    cuts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    ends = np.append(cuts[1:], len(part))
    out = [pa.array(ranked[cuts].astype(np.int32))]
    for values in columns.values():
        values = values[order]
        out.append(pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()))
    yield pa.RecordBatch.from_arrays(out, ["part", *columns])


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(["part int", *(f"{c} binary" for c in columns)])


def _by_part(packed: DataFrame, parts: int) -> GroupedData:
    """The rows of each part together, in as many tasks as there are parts."""
    return packed.repartition(parts, "part").groupBy("part")


def word_counts(rows: DataFrame) -> DataFrame:
    """Each token of ``text``: ``key`` (a hash), ``count`` in rows to ``learn`` from, ``uses`` in all."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            tokens, row, place = _tokens(batch.column("text"))
            at = np.flatnonzero(place > 0)
            order, starts = _groups(tokens[at])
            learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)[row[at]]
            counts, uses = np.add.reduceat(learn[order], starts), np.diff(np.append(starts, len(at)))
            keys = tokens[at[order[starts]]].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, counts, uses)], ["key", "count", "uses"])

    found = rows.select("text", "learn").mapInArrow(count, "key long, count long, uses long")
    return found.groupBy("key").agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))


def counts_of_counts(texts: DataFrame, length: int, parts: int) -> dict[int, int]:
    """How many runs of ``length`` tokens occur once, twice and so on, as far as discounts need it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            tokens, _, place = _tokens(batch.column("text"))
            at = np.flatnonzero(place >= length - 1)
            runs = joined_hash(_contexts(tokens, place, at, length - 1)[-1], tokens[at])
            runs, counts = np.unique(runs, return_counts=True)
            part = (runs >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            yield from _packed(part, {"run": runs, "count": counts.astype(np.uint32)})

    def tally(table: pa.Table) -> pa.Table:
        order, starts = _groups(_unpacked(table, "run", np.uint64))
        counts = np.add.reduceat(_unpacked(table, "count", np.uint32)[order].astype(np.int64), starts)
        few = np.bincount(counts[counts <= TRUSTED + 1], minlength=TRUSTED + 2)
        return pa.table({"count": np.arange(len(few)), "n": few})

    runs = texts.select("text").mapInArrow(count, _schema(["run", "count"]))
    found = written(_by_part(runs, parts).applyInArrow(tally, "count long, n long"), "counts-of-counts")
    return {r["count"]: r["n"] for r in found.groupBy("count").agg(F.sum("n").alias("n")).collect()}


def discounts(counts_of_counts: dict[int, int], trusted: int = TRUSTED) -> np.ndarray:
    """Good-Turing discount factor of each count from 0 to ``trusted``.

    Where the counts of counts are too few to give factors between 0 and 1, half an occurrence
    is taken off instead.
    """
    n = [counts_of_counts.get(r, 0) for r in range(trusted + 2)]
    common = (trusted + 1) * n[trusted + 1] / n[1] if n[1] else 1.0
    out = np.ones(trusted + 1)
    for r in range(1, trusted + 1):
        turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        value = (turing - common) / (1 - common) if common < 1 else 0.0
        out[r] = value if 0 < value < 1 else (r - 0.5) / r
    return out


@dataclass
class Parts:
    """Deals tokens to ``count`` parts by the word before them; ``divided`` words take ``shares`` parts each."""

    count: int
    divided: np.ndarray
    shares: np.ndarray

    def shares_of(self, before: np.ndarray) -> np.ndarray:
        """Number of parts of each word, 0 if it is not divided."""
        return _find(self.divided, before, self.shares)[0]

    def part(self, before: np.ndarray, share: np.ndarray | int = 0) -> np.ndarray:
        part = (before % np.uint64(self.count)).astype(np.int64) + share
        return np.where(part < self.count, part, part - self.count)


def told_pairs(rows: DataFrame, parts: Parts, common: Broadcast) -> DataFrame:
    """What parts cannot see in their own tokens, packed for each ``part``.

    These are the counts (``known``) of all words that are not ``common``, and how often (``times``)
    each ``word`` follows a divided one (``before1``).
    """

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            tokens, row, place = _tokens(batch.column("text"))
            at = np.flatnonzero(place > 0)
            at = at[~_find(common.value[0], tokens[at], common.value[1])[1] | (parts.shares_of(tokens[at - 1]) > 0)]
            order, starts = _groups(joined_hash(tokens[at - 1], tokens[at]))
            learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)[row[at]]
            times, at = np.add.reduceat(learn[order], starts), at[order[starts]]
            yield from _packed(parts.part(tokens[at]), {"word": tokens[at], "before1": tokens[at - 1], "times": times})

    def tell(table: pa.Table) -> pa.Table:
        word, before = (_unpacked(table, c, np.uint64) for c in ("word", "before1"))
        times = _unpacked(table, "times", np.int64)
        order, starts = _groups(joined_hash(before, word))
        times, at = np.add.reduceat(times[order], starts), order[starts]
        word, before = word[at], before[at]
        order, starts = _groups(word)
        known = np.empty(len(word), np.int64)
        known[order] = np.repeat(np.add.reduceat(times[order], starts), np.diff(np.append(starts, len(word))))
        shares = parts.shares_of(before)
        copies = np.maximum(shares, 1)
        at = np.repeat(np.arange(len(word)), copies)
        share = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
        columns = {
            "word": word[at], "before1": np.where(shares > 0, before, np.uint64(0))[at],
            "times": np.where(shares > 0, times, 0)[at], "known": known[at],
        }
        return pa.Table.from_batches(_packed(parts.part(before[at], share), columns))

    found = rows.select("text", "learn").mapInArrow(pairs, _schema(["word", "before1", "times"]))
    return _by_part(found, parts.count).applyInArrow(tell, _schema(["word", "before1", "times", "known"]))


def _with_context(
    before: np.ndarray, word: np.ndarray, times: np.ndarray, lower: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """log10 P(word | before) of each entry, given that after the shorter context (``lower``).

    ``times`` says how often the entry occurs in training.  All entries of a context must be given.
    """
    order, starts = _groups(joined_hash(before, word))
    counts, at = np.add.reduceat(times[order], starts), order[starts]
    kept = counts * factors[np.minimum(counts, TRUSTED + 1)]
    value = lower[at]
    by_context, firsts = _groups(before[at])
    seen = np.where(counts > 0, 10.0**value, 0.0)
    count, whole, free = (np.add.reduceat(x[by_context], firsts) for x in (counts, kept, seen))
    total = np.maximum(np.maximum(count, whole + 0.5), 0.5)
    weight = np.where(count > 0, np.log10((1 - whole / total) / np.maximum(1 - free, 1e-12)), 0.0)
    context = np.empty(len(at), np.int64)
    context[by_context] = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(at))))
    value = np.where(counts > 0, np.log10(np.where(counts > 0, kept, 1.0) / total[context]), value + weight[context])
    out = np.empty(len(word))
    out[order] = np.repeat(value, np.diff(np.append(starts, len(word))))
    return out


def score_texts(
    docs: DataFrame,
    training: DataFrame | Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = ORDER,
    common_runs: int = COMMON_RUNS,
    part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """Learn from the texts of ``training`` and score those of ``docs``.

    ``training`` is a table, or a condition that picks rows of ``docs``; then each text is read once.
    The counts of the ``common_runs`` commonest words are broadcast, which changes no score.

    Returns ``id_col, n_tokens, n_known, train_tokens, base_score, score``: tokens with the end
    token, those seen in training, the number of training tokens, the log10 probability under
    add-half unigrams, and that under the backoff model.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")]
    if isinstance(training, Column):
        rows = docs.select(*columns, F.coalesce(training, F.lit(False)).alias("learn"), F.lit(True).alias("asked"))
    else:
        rows = docs.select(*columns, F.lit(False).alias("learn"), F.lit(True).alias("asked")).unionByName(
            training.select(*columns, F.lit(True).alias("learn"), F.lit(False).alias("asked"))
        )
    words = written(word_counts(rows), "word-counts")
    tokens, types, uses = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.coalesce(F.sum("uses"), F.lit(0))
    ).first()
    base_total = tokens + 0.5 * (types + 1)

    top = words.orderBy(F.desc("uses"), "key").limit(common_runs).select("key", "count").toArrow()
    keys, counts = top["key"].to_numpy().view(np.uint64), top["count"].to_numpy()
    ranked = np.argsort(keys)
    common = docs.sparkSession.sparkContext.broadcast((keys[ranked], counts[ranked]))
    many = words.filter(F.col("uses") > part_tokens).select("key", "uses").toArrow()
    # Each text begins as often as it ends.
    divided = {k % 2**64: n for k, n in zip(many["key"].to_pylist(), many["uses"].to_pylist(), strict=True)}
    if int(END_HASH) in divided:
        divided[int(BEGIN_HASH)] = divided.pop(int(END_HASH))
    n_parts = max(1, -(-uses // part_tokens))
    shares = [min(n_parts, -(-divided[k] // part_tokens)) for k in sorted(divided)]
    parts = Parts(n_parts, np.array(sorted(divided), np.uint64), np.array(shares, np.int64))

    learned = rows.filter("learn")
    factors = [
        np.append(discounts(counts_of_counts(learned, length, n_parts)), 1.0) for length in range(2, order + 1)
    ]
    told = written(told_pairs(rows, parts, common), "word-pairs")
    contexts = [f"before{n}" for n in range(1, max(order, 2))]

    def deal(turn: int, turns: int):
        def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", _SLICE):
                tokens, row, place = _tokens(batch.column("text"))
                at = np.flatnonzero(place > 0)
                before = tokens[at - 1]
                shares = parts.shares_of(before)
                divided, share = np.flatnonzero(shares), np.zeros(len(at), np.int64)
                own = at[divided]
                by = np.where(place[own] > 1, tokens[own - 2], tokens[own])
                share[divided] = by % shares[divided].astype(np.uint64)
                part = parts.part(before, share)
                mine = np.flatnonzero(part % turns == turn)
                at, part, row = at[mine], part[mine], row[at[mine]]
                learn, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("learn", "asked"))
                ids = batch.column("id")
                about = _LEARN * learn + _ASKED * asked + _NO_ID * ids.is_null().to_numpy(zero_copy_only=False)
                about = about[row] + _DIVIDED * (shares[mine] > 0)
                before = dict(zip(contexts, _contexts(tokens, place, at, len(contexts)), strict=True))
                ids = ids.fill_null(0).to_numpy()[row]
                yield from _packed(part, {"id": ids, "about": about.astype(np.uint8), "word": tokens[at], **before})

        return dealt

    def score(table: pa.Table) -> pa.Table:
        told, texts = (table.filter(f(table["about"])) for f in (pc.is_null, pc.is_valid))
        about, word = _unpacked(texts, "about", np.uint8), _unpacked(texts, "word", np.uint64)
        rare, times, known = (
            _unpacked(told, c, kind) for c, kind in (("word", np.uint64), ("times", np.int64), ("known", np.int64))
        )
        pairs = np.flatnonzero(times)
        ranked, starts = _groups(rare)
        ranked = ranked[starts]

        def count_of(words: np.ndarray) -> np.ndarray:
            counts, found = _find(common.value[0], words, common.value[1])
            counts[~found] = _find(rare[ranked], words[~found], known[ranked])[0]
            return counts

        counts = count_of(word)
        base = np.log10((counts + 0.5) / base_total)
        value = base.copy()
        for n, factor in enumerate(factors):
            before = _unpacked(texts, contexts[n], np.uint64)
            at = np.flatnonzero(before)
            # Parts of a divided word are told all its pairs instead of counting their own.
            learn = (about & _LEARN > 0) & ((about & _DIVIDED == 0) | (n > 0))
            entries = [before[at], word[at], learn[at].astype(np.int64), value[at]]
            if n == 0 and len(pairs):
                lower = np.log10((count_of(rare[pairs]) + 0.5) / base_total)
                more = (_unpacked(told, "before1", np.uint64)[pairs], rare[pairs], times[pairs], lower)
                entries = [np.concatenate(x) for x in zip(entries, more, strict=True)]
            value[at] = _with_context(*entries, factor)[: len(at)]

        # Sums of each document, dealt by document; those without an id make up a part of their own.
        at = np.flatnonzero(about & _ASKED)
        ids, no_id = _unpacked(texts, "id", np.int64)[at], about[at] & _NO_ID > 0
        starts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (no_id[1:] != no_id[:-1]))[: len(at)])
        sums = [np.add.reduceat(x[at], starts) for x in ((counts > 0).astype(np.int64), base, value)]
        values = [ids[starts], np.diff(np.append(starts, len(at))), *sums]
        part = np.where(no_id[starts], groups, mix(ids[starts].view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        packed = list(_packed(part, dict(zip(("id", *kinds), values, strict=True))))
        return pa.Table.from_batches(packed) if packed else pa.table({c: pa.array([], t) for c, t in sums_type.items()})

    def add_up(table: pa.Table) -> pa.Table:
        ids = _unpacked(table, "id", np.int64)
        order, starts = _groups(ids)
        sums = {c: np.add.reduceat(_unpacked(table, c, kind)[order], starts) for c, kind in kinds.items()}
        no_id = np.full(len(starts), table["part"][0].as_py() == groups)
        return pa.table({"id": pa.array(ids[order[starts]], mask=no_id), **sums})

    kinds = {"n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}
    sums_type = {"part": pa.int32(), "id": pa.binary(), **dict.fromkeys(kinds, pa.binary())}
    scored, turns = [], min(TURNS, n_parts)
    groups = n_parts // (2 * turns) + 1
    for turn in range(turns):
        texts = rows.mapInArrow(deal(turn, turns), _schema(["id", "about", "word", *contexts]))
        both = texts.unionByName(told.filter(F.col("part") % turns == turn), allowMissingColumns=True)
        sums = _by_part(both, n_parts).applyInArrow(score, _schema(["id", *kinds]))
        found = _by_part(sums, groups).applyInArrow(
            add_up, "id long, n_tokens long, n_known long, base_score double, score double"
        )
        scored.append(written(found, "part-scores"))
    whole = reduce(DataFrame.unionByName, scored).groupBy("id").agg(*[F.sum(c).alias(c) for c in kinds])
    return whole.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
