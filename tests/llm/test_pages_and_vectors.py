"""Web archives and vector search against plain Python."""

import glob
import gzip
import hashlib
import os

import numpy as np
import pytest

from pesolens.llm import captures, topk
from pesolens.operators.components import connected_components


def test_pages_round_trip_through_archives(spark, scratch_dir):
    page = "<p>é WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n</p>" + "x" * 1000
    html = {1: page, 2: "short", 3: "short", 4: None, 5: page, 6: "", 7: page + "!", 9: page}
    rows = [(i, None if i == 2 else f"http://a.example/{i} b", t) for i, t in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures.write_archive(pages, scratch_dir + "/warc", file_pages=2)
    records = captures.read_archive(spark, scratch_dir + "/warc")
    assert records.count() == 3 * len(html)
    for row in captures.assemble(records).collect():
        page_id = int(row.capture_id.split(":")[-1][:-1])
        payload = (html[page_id] or "").encode()
        assert row.request and row.metadata and row.request.type == "request"
        assert row.response.length == len(payload) and row.response.digest == hashlib.sha1(payload).hexdigest()
        again = page_id in (1, 5)
        assert row.response.type == ("revisit" if again else "response")
        assert row.response.refers_to == ("<urn:page:response:9>" if again else None)
        assert row.response.content == (b"" if again else payload)


@pytest.mark.parametrize("block", [7, 1000])
def test_search_matches_brute_force(spark, block):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(120, 6)), 2)
    vectors[10:40] = vectors[10]
    vectors[50] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [float("inf")] * 6)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = topk.search(table.filter("vec_id % 10 = 0"), table, block_rows=block)
    whole, expected = np.floor(vectors * 256).astype(int), set()
    for q in range(0, 120, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(120), -scores)) if i != q][:5]
        expected |= {(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert topk.search(table.limit(0), table).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 199), (199, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {199: 199, 200: 199}
    assert sorted(map(tuple, found)) == sorted(expected.items())


def test_repeated_queries_find_all_their_neighbours(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<double>")
    asked = table.filter("vec_id = 3")
    found = topk.search(asked.union(asked), table, block_rows=7).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(k, 20 - k) for k in range(1, 6) for _ in range(2)]


def test_a_changed_payload_changes_the_reported_digest(spark, scratch_dir):
    page = "<p>" + "x" * 2000
    rows = [(1, "u", page), (2, "u", page), (3, "u", "short")]
    captures.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/warc")
    # The archive is damaged on purpose: one letter of the stored payload changes.
    os.mkdir(scratch_dir + "/damaged")
    for name in glob.glob(scratch_dir + "/warc/*.gz"):
        with gzip.open(name) as whole, gzip.open(scratch_dir + "/damaged/" + os.path.basename(name), "w") as damaged:
            damaged.write(whole.read().replace(b"<p>x", b"<p>y"))
    changed = hashlib.sha1(page.replace("<p>x", "<p>y").encode()).hexdigest()
    for folder, digest in (("warc", hashlib.sha1(page.encode()).hexdigest()), ("damaged", changed)):
        found = captures.assemble(captures.read_archive(spark, f"{scratch_dir}/{folder}", contents=False)).collect()
        found = {r.capture_id[19:-1]: r.response for r in found}
        assert [found[i].digest for i in "12"] == [digest] * 2 and found["1"].type == "revisit"
        assert found["1"].length == 2003 and found["3"].digest == hashlib.sha1(b"short").hexdigest()
