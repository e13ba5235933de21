"""Filling in the middle, ranked search and sharding against brute force and exact round trips. All texts are made up."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.llm import fill_in_middle, search, sharding

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ODD_TEXTS = [None, "", "\n", "\n\n", "one line", "a\nb\n", "a\nb", "é漢\n😀 x\n\ny", "has <M> in it\nx", "ends <\n<P", "q\r\nr", " \n"]


def rows_of(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", "y", 3, "z") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, output string, size int, cell string")


def test_texts_are_cut_at_the_drawn_lines(spark):
    texts = ODD_TEXTS + ["".join(random.Random(i).choices("ab \n", k=40)) for i in range(200)]
    docs = rows_of(spark, texts)
    for rate, spm_rate in ((100, 50), (60, 0), (0, 50)):
        got = fill_in_middle.fill_in_middle(docs, rate=rate, spm_rate=spm_rate).withColumn("back", fill_in_middle.restored())
        for r in got.collect():
            text = texts[r.doc_id] or ""
            lines = re.findall(r"[^\n]*\n|[^\n]+", text)
            digest = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
            h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
            a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
            first, middle, last = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
            want = ("psm", f"<P>{first}<S>{last}<M>{middle}") if h[3] % 100 >= spm_rate else ("spm", f"<S>{last}<P>{first}<M>{middle}")
            cuts = (len(first), len(middle))
            if not text or h[2] % 100 >= rate or re.search("<[PSM]>", text):
                want, cuts = ("plain", text), (None, None)
            assert (r.n, r.form, r.output, r.back) == (len(lines), *want, text)
            assert (r.prefix_chars, r.middle_chars) == cuts


def test_long_texts_and_missing_ids_are_cut(spark):
    long = "line of words\n" * 150_000 + "x" * 1_000_000
    docs = rows_of(spark, [long, long, "a\nb", "a\nb"], [1, None, None, None])
    got = fill_in_middle.fill_in_middle(docs).withColumn("same", fill_in_middle.restored()).join(docs.select("text"), F.col("same") == F.col("text"))
    assert got.select("n").distinct().count() == 2 and got.count() == 8
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0


def brute_force(texts, items, k):
    bags = [Counter(re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in re.findall(TERM, text or "")) for text in texts]
    held = [sum(b.values()) for b in bags]
    docs, length, holding = sum(n > 0 for n in held), sum(held), Counter(t for b in bags for t in b)
    out = {}
    for item, text in items:
        asked, scores = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in re.findall(TERM, text or "")), []
        for i, bag in enumerate(bags):
            score = sum(n * math.floor(1000 * math.log((2 * docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 12 * (75 + 25 * held[i] * docs // length)))
                        for t, n in asked.items() if bag[t])
            scores += [(-score, i)] if score else []
        out[item] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)] + ["É1", "Straße", "漢字", "WORD", "word"]
    pick = lambda n: rng.choice([" ", "\n", "_-"]).join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    texts = [None, "", "...", "w0", "w0"] + [pick(rng.choice([1, 5, 40, 400])) for _ in range(600)] + ["w1 w2 w3"] * 40
    items = [(i, pick(rng.choice([1, 3, 12, 40]))) for i in range(30)] + [(90, None), (91, "nowhere"), (92, "w140 w140 w0")]
    want = brute_force(texts, items, 20)
    docs = rows_of(spark, texts).repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id bigint, text string").withColumn("query", F.lit("x"))
    monkeypatch.setattr(search, "PIECE_BYTES", 50)
    for block_terms in (search.BLOCK_TERMS, 60):
        got = search.ranked_documents(docs, asked, block_terms=block_terms).collect()
        found = {i: [(r.doc_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.item_id == i] for i, _ in items}
        assert found == want and all(1 <= r["rank"] <= 20 for r in got)


def test_accumulators_stop_without_changing_scores():
    rng = np.random.default_rng(0)
    import pyarrow as pa
    terms = [np.flatnonzero(rng.random(40) < np.linspace(0.01, 0.9, 40)) for _ in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array([len(t) for t in terms]), pa.array([t.tolist() for t in terms], pa.list_(pa.int32())),
                                        pa.array([[1] * len(t) for t in terms], pa.list_(pa.int64()))], ["id", "n", "terms", "counts"])
    postings = search.Postings(batch, 40, 3000, sum(map(len, terms)))
    query = [(t, 4000 - 90 * t) for t in range(40)]
    ids, scores = postings.best(query, 20, 0)
    full = np.zeros(3000, np.int64)
    for t, weight in query:
        a, b = postings.starts[t:t + 2]
        full[postings.rows[a:b]] += weight * postings.gains[a:b]
    assert ids.tolist() == np.lexsort((np.arange(3000), -full))[:20].tolist() and (full[ids] == scores).all()
    assert len(postings.best(query, 20, int(full.max()) + 1)[0]) == 0


def test_search_without_rows_ids_or_items(spark):
    docs = rows_of(spark, ["w1", "w1", "w1 w1", None], [None, 4, 5, 6])
    items = spark.createDataFrame([(1, "W1"), (1, "w1 w2"), (None, "w1")], "item_id bigint, text string")
    got = search.ranked_documents(docs, items).orderBy("item_id", "score", "rank").collect()
    assert [r.doc_id for r in got if r.item_id is None] in ([None, 4, 5], [5, None, 4]) and len(got) == 9
    assert search.ranked_documents(docs, items.where("false")).count() == 0
    assert search.ranked_documents(docs.where("false"), items).count() == 0


def test_capacity_is_the_smallest():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.choice([1, 2, 9, 30]) for _ in range(rng.randrange(1, 9))]
        runs = rng.randrange(1, 5)
        cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), runs - 1)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cut, len(sizes)])) for cut in cuts)
        upto = np.concatenate([[0], np.cumsum(sizes)])
        run = sharding.balanced_runs(np.array(sizes), runs)
        assert sharding.smallest_capacity(upto, runs) == best == np.bincount(run, weights=sizes).max()
        assert len(run) == len(sizes) and (np.diff(run) >= 0).all() and run.max() < runs


def test_shards_are_even_and_keep_equal_texts(spark, tmp_path):
    texts = [f"text {i} " * (i % 50 + 1) for i in range(3000)] + ["copied " * 20] * 3000 + [None, "", "é"]
    docs = rows_of(spark, texts)
    got = sharding.sharded(docs, shards=8).collect()
    assert len(got) == len(texts) and set(got[0].asDict()) == {*docs.columns, "shard", "slot"}
    sizes, slots, shard_of = Counter(), {}, {}
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 8 and shard_of.setdefault(r.text or "", r.shard) == r.shard
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    *rest, largest = sorted(sizes.values())
    assert largest == 3000 * 148 and max(rest) < 1.05 * min(rest)
    assert sorted(got, key=str) == sorted(sharding.sharded(docs.repartition(7), shards=8).collect(), key=str)
    sharding.write_shards(docs, f"{tmp_path}/shards", shards=8)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert written.count() == len(texts) and written.select("shard", "slot").distinct().count() == len(texts)


@pytest.mark.parametrize("texts", [[], [None], ["same"] * 9])
def test_fewer_texts_than_shards(spark, texts):
    got = sharding.sharded(rows_of(spark, texts, [1] * len(texts))).collect()
    assert sorted(r.slot for r in got) == list(range(len(texts))) and len({r.shard for r in got}) <= 1
