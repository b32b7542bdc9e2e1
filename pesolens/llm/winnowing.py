"""Fingerprints of texts by winnowing, in built-in column functions only.

A text is read as lower-case words between white space; longer words count as pieces of 24
characters.  A hash rolls over the text, one for every run of ``words`` words, and of each ``window``
consecutive runs the one with the smallest hash is kept, the rightmost of equal ones.  Neighbouring
windows mostly agree, so about two in ``window + 1`` runs are kept, while texts with a common passage
of at least ``words + window - 1`` words always keep a common run.

Null and blank texts have an empty fingerprint.  A text shorter than a run is one run, one with fewer
runs than a window is one window.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
WINDOW = 6
LOW = (1 << 32) - 1


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _rolling(items: Column, length: int, join: Callable[..., Column]) -> Column:
    """For each position the join of ``length`` items from there on, or of those that are left."""
    return F.transform(items, lambda x, i: join(x, *[F.get(items, i + k) for k in range(1, length)]))


def words_of(text: Column) -> Column:
    """The lower-case words of a text, null counting as empty."""
    pieces = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(\S{24})", "$1 ")
    return F.array_remove(F.split(pieces, r"\s+"), "")


def fingerprint(text: Column, words: int = WORDS, window: int = WINDOW) -> Column:
    """The runs kept of a text, in order: an array of ``position`` (in words, from 0) and 64-bit ``hash``."""

    def keep(runs: Column) -> Column:
        # The upper half of the hash, then the position, later ones lower: the least value is kept.
        ranked = F.transform(runs, lambda h, i: F.shiftleft(F.shiftright(h, 32), 32) + (F.lit(LOW) - i))
        least = _once(ranked, lambda r: _rolling(r, window, F.least) if window > 1 else r)
        kept = F.array_distinct(F.slice(least, 1, F.greatest(F.size(runs) - (window - 1), F.lit(1))))
        positions = F.transform(kept, lambda r: (F.lit(LOW) - r.bitwiseAND(F.lit(LOW))).cast("int"))
        return F.transform(positions, lambda p: F.struct(p.alias("position"), F.get(runs, p).alias("hash")))

    def whole_runs(tokens: Column) -> Column:
        # The last positions have fewer words left than a run.
        count = F.greatest(F.size(tokens) - (words - 1), F.lit(1))
        return F.slice(_rolling(tokens, words, F.xxhash64), 1, count)

    return _once(_once(words_of(text), whole_runs), keep)


def hashes(fingerprints: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(fingerprints["hash"])


def likeness(a: Column, b: Column) -> Column:
    """Share of two sets of hashes that both have, from 0 to 1; two empty ones are alike."""
    both, total = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * both / F.greatest(total, F.lit(1)))
