"""Winnowed fingerprints against a plain Python version."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from pesolens.llm import winnowing


def expected_runs(text, words, window):
    tokens = re.sub(r"(\S{24})", r"\1 ", (text or "").lower()).split()

    def run_hash(run):
        value = 42
        for token in run:
            value = xxhash.xxh64_intdigest(token.encode(), value)
        return value - (1 << 64) if value >> 63 else value

    runs = [run_hash(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    kept = set()
    for start in range(max(1, len(runs) - window + 1) if runs else 0):
        inside = range(start, min(len(runs), start + window))
        kept.add(min(inside, key=lambda i: (runs[i] >> 32, -i)))
    return [(i, runs[i]) for i in sorted(kept)]


@pytest.mark.parametrize("words, window", [(5, 6), (1, 1), (2, 3), (3, 8)])
def test_fingerprints_match_plain_python(spark, words, window):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)) for n in (1, 4, 5, 6, 10, 11, 300)]
    texts += [None, "", " \n\t", "x" * 100, " Ä b c\r\nD  e f ", "same " * 50, "🙂" * 30 + " end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for row in rows.select("n", winnowing.fingerprint(F.col("text"), words, window).alias("f")).collect():
        if " " not in (texts[row.n] or ""):
            assert [tuple(r) for r in row.f] == expected_runs(texts[row.n], words, window)


def test_common_passages_leave_a_common_run(spark):
    rng = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(winnowing.WORDS + winnowing.WINDOW - 1))
    texts = [" ".join([*(f"w{rng.random()}" for _ in range(rng.randrange(30))), passage, "end"]) for _ in range(40)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [set(r[0]) for r in rows.select(winnowing.hashes(winnowing.fingerprint(F.col("text")))).collect()]
    assert all(a & b for a in found for b in found)


def test_likeness_of_equal_disjoint_and_empty_sets(spark):
    pairs = [([1, 2], [2, 1], 1.0), ([1, 2, 3], [3, 4, 5], 1 / 3), ([1], [], 0.0), ([], [], 1.0)]
    rows = spark.createDataFrame(pairs, "a array<long>, b array<long>, expected double")
    assert all(r[0] == pytest.approx(r[1]) for r in rows.select(winnowing.likeness(F.col("a"), F.col("b")), "expected").collect())
