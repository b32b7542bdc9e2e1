"""Find credentials in texts and tell live-looking ones from widely copied examples.

Known shapes are found by pattern: assignments (``password = ...``), access keys and long
hexadecimal strings.  Long mixed strings of letters and digits are further candidates.  The hash
of every candidate is then counted over the whole corpus by distinct repositories and owners: a
value in many repositories or of many owners is a copied example, one that few have may be live.
Further candidates count as findings only if they may be live.

Positions are code points, the end exclusive.  Null texts count as empty.  Null owners and
repositories are one owner and one repository.  Rows with equal ids are reported together,
and so are rows without an id.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesolens.llm.storage import written

# Kind, pattern, group that holds the value, least length of the value.
KINDS = [
    (
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
# Strings of at least this length with upper case, lower case and digits are candidates.
MIXED = ("mixed", r"[A-Za-z0-9+/_-]{20,}", 0, 20)
ORDER = {kind: i for i, (kind, *_) in enumerate([*KINDS, MIXED])}
# A value seen with more owners than this is a copied example.
FEW_OWNERS = 2
# A value in more repositories than this is copied around, even if one owner has them all.
FEW_REPOSITORIES = 20

_COMPILED = [(k, re.compile(p, re.ASCII | re.IGNORECASE * (k == "assign")), g, n) for k, p, g, n in [*KINDS, MIXED]]
# A quick test that every text with a finding passes.
_MAYBE = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
    r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|[A-Za-z0-9+/_-]{20}"
)


def _is_mixed(value: str) -> bool:
    return bool(re.search("[a-z]", value) and re.search("[A-Z]", value) and len(re.findall("[0-9]", value)) >= 3)


def candidates_in(text: str) -> list[dict]:
    """All candidates of one text, in order of position and kind."""
    found = []
    for kind, pattern, group, least in _COMPILED:
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) >= least and (kind != "mixed" or _is_mixed(value)):
                found.append(
                    {
                        "start": match.start(), "end": match.end(), "kind": kind,
                        "value": hashlib.sha256(value.encode()).hexdigest(),
                    }
                )
    taken = [(x["start"], x["end"]) for x in found if x["kind"] != "mixed"]
    found = [
        x
        for x in found
        if x["kind"] != "mixed" or not any(a < x["end"] and x["start"] < b for a, b in taken)
    ]
    return sorted(found, key=lambda x: (x["start"], ORDER[x["kind"]]))


_SPAN = "struct<start: int, end: int, kind: string, value: string>"


def find_candidates(docs: DataFrame) -> DataFrame:
    """``id, repository, owner, candidates`` for each row of ``id, repository, owner, text``."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3)
            maybe = pc.fill_null(pc.match_substring_regex(texts, _MAYBE), False).to_pylist()
            found = [candidates_in(t.as_py()) if m else [] for t, m in zip(texts, maybe, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.list_(span))], ["id", "repository", "owner", "candidates"]
            )

    return docs.mapInArrow(scan, f"id long, repository string, owner string, candidates array<{_SPAN}>")


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value: ``value, repositories, owners``.

    Counting goes from (value, owner, repository) up in steps, so a value that is everywhere is
    reduced inside each task before it meets its equals.
    """
    each = candidates.select(F.explode("candidates.value").alias("value"), "repository", "owner")
    per_owner = each.distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return per_owner.groupBy("value").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners")
    )


def find_credentials(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    few_owners: int = FEW_OWNERS,
    few_repositories: int = FEW_REPOSITORIES,
) -> DataFrame:
    """Per document: ``id_col`` and ``findings``.

    A finding has ``start, end, kind, value`` (a SHA-256), the value's ``repositories`` and
    ``owners`` in the corpus, and ``live``: whether at most ``few_owners`` owners and
    ``few_repositories`` repositories have it.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(repository_col).cast("string").alias("repository"),
        F.col(owner_col).cast("string").alias("owner"), F.col(text_col).alias("text"),
    )
    found = written(find_candidates(rows), "credential-candidates")
    counts = ownership(found)
    each = found.select("id", F.explode("candidates").alias("c")).select("id", "c.*")
    live = (F.col("owners") <= few_owners) & (F.col("repositories") <= few_repositories)
    kept = each.join(counts, "value").withColumn("live", live).filter((F.col("kind") != "mixed") | F.col("live"))
    rank = F.coalesce(*[F.when(F.col("kind") == k, i) for k, i in ORDER.items()])
    finding = F.struct("start", rank.alias("rank"), "end", "kind", "value", "repositories", "owners", "live")
    per_doc = kept.groupBy("id").agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    none = found.filter(F.size("candidates") == 0).select("id")
    dropped = found.filter(F.size("candidates") > 0).select("id").distinct()
    same = F.col("id").eqNullSafe(F.col("_id"))
    with_any = dropped.join(per_doc.withColumnRenamed("id", "_id"), same, "left").drop("_id")
    kind = per_doc.schema["findings"].dataType
    return with_any.unionByName(none.withColumn("findings", F.lit(None).cast(kind))).select(
        F.col("id").alias(id_col), F.coalesce("findings", F.array().cast(kind)).alias("findings")
    )
