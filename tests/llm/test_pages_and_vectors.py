"""Operators on web pages and vectors over small made-up rows."""

import random
import zlib

import numpy as np
import pytest

from demandcast.llm.url_filter import Rule, judge_urls
from demandcast.llm.vector_search import nearest_vectors
from demandcast.llm.warc import payload_digest, read_archives, record, salvage, write_archives

PAGES = "page_id long, url string, html string, verdict string, row string"


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    rules = [Rule("allow", "com/"), Rule("block", "bad.com/"), Rule("block", "org/ads/")]
    rows = [(i, f"http://site{i}.com/page/{i}", None, "x", "x") for i in range(60)]
    rows += [(100 + i, f"http://x{i}.org/ads/click?id={i}", None, "x", "x") for i in range(60)]
    rows += [(1, "https://Very.BAD.com/a?b=/c", "", "x", "x"), (2, None, "", "x", "x"), (3, "no scheme", "", "x", "x"), (4, "http://notbad.com", "", "x", "x"),
             (5, "http://new.net/ads/click?id=3", "", "x", "x")]
    found = {(r.page_id, r.host): r for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert len(found) == len(rows)
    bad = found[1, "very.bad.com"]
    assert (bad.path, bad.rule, bad.verdict) == ("/a", "bad.com/", "block")
    assert found[2, ""].rule is None and found[3, ""].path == "" and found[4, "notbad.com"].rule is None
    assert found[5, "new.net"].verdict == "block"
    assert judge_urls(spark.createDataFrame([], PAGES), rules).count() == 0


def test_archives_round_trip_with_revisits(spark):
    rows = [(3, "http://a/", "same", "x", "x"), (1, "http://b/?q=ä b", "same", "x", "x"), (2, None, None, "x", "x"), (4, "http://c/", "", "x", "x"),
            (5, "http://d/", "é" * 500_000, "x", "x"), (5, "http://d/", "é" * 500_000, "x", "x")]
    found = read_archives(spark, write_archives(spark.createDataFrame(rows, PAGES))).collect()
    page = lambda uri: uri and int(uri.split(":")[2])
    got = sorted((page(r.record_id), r.record_type, page(r.refers_to), r.payload_bytes, r.payload_digest) for r in found)
    digest = lambda text: payload_digest(text.encode())
    assert got == sorted([
        (1, "response", None, 4, digest("same")), (3, "revisit", 1, 4, digest("same")), (2, "response", None, 0, digest("")), (4, "revisit", 2, 0, digest("")),
        (5, "response", None, 1_000_000, digest("é" * 500_000)), (5, "revisit", 5, 1_000_000, digest("é" * 500_000)),
    ], key=lambda r: (r[0], r[1]))
    assert write_archives(spark.createDataFrame([], PAGES)) == [] and read_archives(spark, []).count() == 0


def test_every_payload_survives_a_shuffled_input(spark):
    rows = [(i, f"http://p/{i}", f"text {i % 100}" if i % 3 else "common", "x", "x") for i in range(5000)] + [(7, "http://p/7", "text 7", "x", "x")] * 3
    pages = spark.createDataFrame(rows, PAGES).repartition(7, "page_id")
    found = read_archives(spark, write_archives(pages)).collect()
    responses = {r.payload: r for r in found if r.record_type == "response"}
    assert len(found) == len(rows) == len({r.record_id for r in found}) and len(responses) == sum(r.record_type == "response" for r in found)
    first = {}
    for page_id, _, html, *_ in rows:
        first[html.encode()] = min(page_id, first.get(html.encode(), page_id))
    assert {payload: int(r.record_id.split(":")[2]) for payload, r in responses.items()} == first
    by_digest = {r.payload_digest: r.record_id for r in responses.values()}
    assert all(r.refers_to == by_digest[r.payload_digest] for r in found if r.record_type == "revisit")


@pytest.mark.parametrize("compressed", [True, False])
def test_reader_recovers_after_damage(compressed):
    # The bytes between records and inside one of them are corrupted on purpose.
    records = [record(f"urn:page:{i}:0", f"http://p/{i}", random.Random(i).randbytes(2000), None, "2000-01-01T00:00:00Z") for i in range(5)]
    if compressed:
        records = [zlib.compress(r, wbits=31) for r in records]
    broken = bytearray(records[2])
    broken[len(broken) // 2] ^= 0xFF
    data = records[0] + b"\x1f\x8b\x08 noise WARC/1.1 noise" + records[1] + bytes(broken) + records[3] + records[4][:-30]
    found = [*salvage(lambda at, n: data[at : at + n], len(data))]
    assert [f["warc-target-uri"] for _, _, f, *_ in found if f] == ["http://p/0", "http://p/1", "http://p/3"]
    assert [end for _, end, *_ in found] == [at for at, *_ in found[1:]] + [len(data)] and found[0][0] == 0
    assert sum(problem is not None for *_, problem in found) == 3


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.3 * rng.normal(size=16)).astype("f4").tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[7][1]) for i in range(200)]  # a common vector
    usable = dict(rows)
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0, None] * 8), (5080, [1.0]), (20, rows[20][1])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, point string")
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), count=10, list_points=100).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    ids, matrix, hits = np.array(sorted(usable)), np.array([usable[i] for i in sorted(usable)], float), 0
    assert set(found) == {i for i in usable if i % 20 == 0}
    for query, ranked in found.items():
        scores = matrix @ np.array(usable[query], float)
        best = [int(ids[j]) for j in np.lexsort((ids, -scores.round(12))) if ids[j] != query][:10]
        assert sorted(ranked) == list(range(1, 11)) and query not in [v for v, _ in ranked.values()]
        assert np.allclose([s for _, s in ranked.values()], [np.dot(np.array(usable[v], float), np.array(usable[query], float)) for v, _ in ranked.values()])
        hits += len({v for v, _ in ranked.values()} & set(best))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_vectors(vectors.where("vec_id = 5000"), vectors).count() == 0


def test_enough_of_many_lists_are_read(spark):
    # Directions without any clusters, so that neighbours are spread over many of the 512 lists.
    matrix = np.random.default_rng(2).normal(size=(8000, 64)).astype("f4")
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), count=10, list_points=16).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    best = {i: set(np.argsort(-(matrix @ matrix[i]))[1:11].tolist()) for i in range(0, 8000, 20)}
    assert set(found) == set(best)
    assert sum(len(found[i] & best[i]) for i in best) >= 0.9 * 10 * len(best)
