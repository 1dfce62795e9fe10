"""Resampling, the multi-index search and the filter audit on small made-up rows, against plain versions."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from tidemark.llm import filter_audit, multi_index, resampling


def plain_resampling(texts, target, ids):
    lower = {c: c + 32 for c in range(65, 91)}

    def buckets(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    held, wanted = (collections.Counter(b for t in side for b in buckets(t)[1]) for side in (texts, target))
    s_all, t_all = held.total() + 10_000, wanted.total() + 10_000
    rows = []
    for doc_id, text in zip(ids, texts):
        n, found = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((held[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: 5 * len(fit) // 100], 1):
        row[4] = rank
    return {tuple(r[:5]) for r in rows}


@pytest.mark.parametrize("digit, chunk", [(12, 20), (3, 4)])
def test_radix_sort_over_many_chunks(spark, digit, chunk):
    bits = {"digit_bits": digit, "chunk_bits": chunk}
    rng = random.Random(1)
    rows = [(rng.randrange(-50, 50), rng.randrange(10**4)) for _ in range(500)] + [(7, 7)] * 40
    got = resampling.radix_sorted(spark.createDataFrame(rows, "a long, b long").repartition(5), "a", "b", **bits)
    assert [(r["a"], r["b"]) for r in got.orderBy("place").collect()] == sorted(rows)
    assert [r["place"] for r in got.orderBy("place").collect()] == list(range(len(rows)))
    same = resampling.radix_sorted(spark.createDataFrame([(1, 1)] * 50, "a long, b long").repartition(3), "a", "b", **bits)
    assert sorted(r["place"] for r in same.collect()) == list(range(50))


def cosine_search(spark, x, shelf):
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9001, None), (9002, [None] * x.shape[1]), (9003, [0.0] * x.shape[1]), (9004, [float("nan")] * x.shape[1]), (None, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = collections.defaultdict(list)
    for r in multi_index.nearest(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, len(x), 50))
    hits = 0
    for q, found in got.items():
        norms = np.sqrt((x * x).sum(1))
        scores = (x * x[q]).sum(1) / (norms * norms[q])
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        assert all(s == pytest.approx(scores[i], abs=1e-12) for i, s in found) and len(found) == 5
        hits += len({i for i, _ in found} & set(best))
    return hits / (5 * len(got)), got


@pytest.mark.parametrize("shelf", [8192, 100])
def test_multi_index_finds_nearly_all_neighbours(spark, monkeypatch, shelf):
    monkeypatch.setattr(multi_index, "SHELF", shelf)
    rng = np.random.default_rng(2)
    scattered = rng.normal(size=(3000, 16))
    clustered = rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] * 5 + rng.normal(size=(3000, 16))
    for x in (scattered, clustered):
        x[1000:2000] = x[1000]  # a third are copies of one vector
        recall, got = cosine_search(spark, x, shelf)
        assert recall >= 0.9
        assert [i for i, _ in got[1500]] == [1000, 1001, 1002, 1003, 1004]


def test_multi_index_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0]), (2, [1.0, 1.0])], "vec_id long, vector array<double>")
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in multi_index.nearest(df, df).collect()}
    assert got == {(1, 2): pytest.approx(1.0), (2, 1): pytest.approx(1.0)}
    assert multi_index.nearest(df.limit(0), df).count() == 0 == multi_index.nearest(df, df.limit(0)).count()


def test_overlaps_of_sorted_lists():
    rng = random.Random(3)
    for size in (0, 1, 5, 300):
        lists = [sorted(rng.sample(range(400), min(size, 400) if i else 400)) for i in range(4)]
        held = collections.Counter(sum(1 << i for i, ids in enumerate(lists) if n in ids) for n in range(400))
        assert filter_audit.overlaps(lists) == held
