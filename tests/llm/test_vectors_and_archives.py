"""Vector searches against brute force, and archives against an exact round trip."""

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakeforge.llm import archives, nearest, similar_vectors

VECTORS = "vec_id bigint, embedding array<float>, label int, vector string"


def vectors(spark, seed=1):
    """Random vectors with copies, near copies and rows that have no direction."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((300, 16)).astype(np.float32)
    x[100:140] = x[0]
    x[140:200] = x[1] + 0.12 * rng.standard_normal((60, 16))
    rows = [(i, v.tolist(), int(i % 2), "x") for i, v in enumerate(x)]
    odd = [(900, None, 0, "x"), (950, [0.0] * 16, 0, "x"), (1000, [float("nan")] * 16, 0, "x"), (1050, [None] * 16, 0, "x"), (1001, [], 1, "x")]
    return x.astype(float), spark.createDataFrame(rows + odd + [(1002, x[0].tolist(), None, "x")], VECTORS)


def cosines(x):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_exact_search_equals_brute_force(spark):
    x, df = vectors(spark)
    got = nearest.nearest_neighbours(df.where("vec_id < 900"), F.col("id") % 50 == 0, relax=1.0).collect()
    s = np.round(cosines(x), 12)
    for q in range(0, 300, 50):
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-s[q, i], i))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert nearest.nearest_neighbours(df.where("vec_id in (0, 900, 950, 7)"), F.col("id") % 50 == 0).count() == 1
    assert nearest.nearest_neighbours(df.where("false"), F.col("id") % 50 == 0).count() == 0


def test_similar_vectors_equal_brute_force(spark):
    x, df = vectors(spark)
    linked = (cosines(x) >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300)[None, :] % 2)
    got = {r.vec_id: r for r in similar_vectors.similar_vector_classes(df).collect()}
    assert [got[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    label = np.arange(300)
    for _ in range(300):
        label = np.where(linked, label[None, :], 999).min(axis=1)
    assert [got[i].component_id for i in range(300)] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 950, 1000, 1050, 1001, 1002))
    assert similar_vectors.similar_vector_classes(df.where("false")).count() == 0


def test_isolated_pairs_share_a_filter_at_any_table_size():
    rng = np.random.default_rng(3)
    x, y = rng.standard_normal((2, 20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + (1 - 0.93**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    for rows in (2_000, 20_000, 200_000, 2_000_000, 200_000_000):
        words, codes = similar_vectors.filter_plan(rows, 64, 0.93)
        apart = np.ones(len(x), bool)
        for seed in range(codes):
            caps = similar_vectors.CapFilters(64, words, seed)
            apart &= ~(caps.passed(x)[:, :, None] == caps.passed(y)[:, None, :]).any(axis=(1, 2))
        assert not apart.any(), rows


def test_isolated_pairs_are_linked(spark):
    rng = np.random.default_rng(6)
    x, y = rng.standard_normal((2, 8_000, 64))
    y -= (x * y).sum(axis=1, keepdims=True) / (x * x).sum(axis=1, keepdims=True) * x
    y = 0.931 * x + (1 - 0.931**2) ** 0.5 * y * np.linalg.norm(x, axis=1, keepdims=True) / np.linalg.norm(y, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(np.concatenate([x, y]))], VECTORS)
    found = similar_vectors.similar_vector_classes(df)
    assert found.where("n_links = 1 and component_id = vec_id % 8000").count() == 16_000


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é<p>" * 400
    pages = [(1, "http://a", long), (2, "http://b", long), (3, None, None), (4, "http://c", "short"), (5, "d\r\nX: y", "short"), (9, "http://e", long)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, payload string")
    got = {r.page_id: r for r in archives.read_archives(archives.pages_to_archives(df, str(tmp_path))).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].payload is None if i in (1, 2) else got[i].payload == data
    assert {i: r.refers_to for i, r in got.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 9: None}
    assert archives.read_archives(archives.pages_to_archives(df.where("false"), str(tmp_path))).count() == 0


def test_directory_of_stored_members(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 50):  # with the lower limit, sizes and offsets are written in 64 bits
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            z.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
            z.writestr("plain", "hello" * 20)
        members = archives.zip_members(pa.BufferReader(data.getvalue()))
        start, size = members["plain"]
        assert set(members) == {"plain"} and data.getvalue()[start:start + size] == b"hello" * 20


def test_repeated_rows_and_two_lengths(spark):
    near = [1.0, 0.1, 0.0]
    rows = [(0, [1.0, 0.0, 0.0]), *[(7, near)] * 6, *[(i, [1.0, i / 10, 0.5]) for i in range(11, 16)],
            (50, [1.0, 2.0]), (51, [1.0, 2.0]), (52, [1.0, 2.01]), (53, [-1.0, 2.0])]
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], VECTORS)
    found = nearest.nearest_neighbours(df, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 0] == [7, 11, 12, 13, 14]
    assert [r.vec_id for r in found if r.query_id == 50] == [51, 52, 53]
    classes = similar_vectors.similar_vector_classes(df).collect()
    assert len(classes) == len(rows)
    assert [(r.n_links, r.component_id) for r in classes if r.vec_id in (7, 0, 50, 51, 52, 53)].count((2, 50)) == 3
    assert {(r.n_links >= 6, r.component_id) for r in classes if r.vec_id in (0, 7)} == {(True, 0)}


def test_relaxed_search_finds_nearly_all(spark):
    x = np.random.default_rng(8).standard_normal((20_000, 32))
    df = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(x.astype(np.float32))], VECTORS)
    found = {(r.query_id, r.vec_id) for r in nearest.nearest_neighbours(df, F.col("id") % 200 == 0).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    scores = u[::200] @ u.T
    scores[np.arange(100), np.arange(0, 20_000, 200)] = -2
    want = {(200 * i, int(j)) for i, js in enumerate(np.argsort(-scores, axis=1)[:, :5]) for j in js}
    assert len(found) == 500 and len(found & want) >= 450
