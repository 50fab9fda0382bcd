"""Sparse-matrix identities, the small worked cases, and exactness of the skew handling."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from weft.operators import matrix as mx


def cells(spark, rows, val_type="double"):
    return mx.from_entries(spark.createDataFrame(rows, f"r long, c long, v {val_type}"), "r", "c", "v")


def as_set(df, digits=9):
    return {tuple(round(x, digits) if isinstance(x, float) else x for x in r) for r in df.collect()}


def test_construction_sums_duplicates_and_drops_zero_and_null(spark):
    m = cells(spark, [(1, 2, 1.0), (1, 2, 2.0), (1, 3, 1.0), (1, 3, -1.0), (2, 2, None), (3, 3, 0.0)])
    assert as_set(m) == {(1, 2, 3.0)}


def test_identities(spark):
    a = cells(spark, [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 3.0), (3, 3, 1.0)])
    b = cells(spark, [(1, 2, 5.0), (2, 1, 1.0)])
    assert as_set(mx.transpose(mx.transpose(a))) == as_set(a)
    assert mx.subtract(a, a).count() == 0
    assert as_set(mx.subtract(mx.add(a, b), b)) == as_set(a)
    norms = mx.row_sums(mx.l1_normalize_rows(a)).collect()
    assert all(abs(r.total - 1.0) < 1e-12 for r in norms)
    assert as_set(mx.gram(a)) == as_set(mx.multiply(a, mx.transpose(a)))


def random_sets(spark, seed=7, rows=60, cols=40, hub=0):
    rnd = random.Random(seed)
    out = []
    for r in range(rows):
        for c in rnd.sample(range(cols), rnd.randint(1, 8)):
            out.append((r, c, 1.0))
        if r % 2 == 0:
            out.append((r, hub, 1.0))
    return mx.binarize(cells(spark, out))


def brute_jaccard(b):
    sets = {}
    for r in b.collect():
        sets.setdefault(r.row, set()).add(r.col)
    out = {}
    for x, sx in sets.items():
        for y, sy in sets.items():
            i = len(sx & sy)
            if i:
                out[(x, y)] = (i, i / len(sx | sy))
    return sets, out


def test_salted_join_equals_plain_join(spark):
    b = random_sets(spark)
    x = b.select(F.col("row").alias("a"), F.col("col").alias("k"))
    y = b.select(F.col("row").alias("b"), F.col("col").alias("k"))
    salted = mx.salted_pairs(x, y, "k", "a", "b", cell_rows=3)
    plain = x.join(y, "k")
    assert sorted(map(tuple, salted.select("a", "b", "k").collect())) == sorted(map(tuple, plain.select("a", "b", "k").collect()))


@pytest.mark.parametrize("pairs_per_block", [20, 10_000])
def test_products_in_blocks_equal_brute_force(spark, pairs_per_block):
    m = random_sets(spark).withColumn("val", 1.0 + F.col("row") + 2.0 * F.col("col"))
    rows = {}
    for r in m.collect():
        rows.setdefault(r.row, {})[r.col] = r.val
    want = {}
    for i, x in rows.items():
        for j, y in rows.items():
            if x.keys() & y.keys():
                want[(i, j)] = sum(x[k] * y[k] for k in x.keys() & y.keys())
    for product in (mx.gram(m, pairs_per_block), mx.multiply(m, mx.transpose(m), pairs_per_block)):
        assert {(r.row, r.col): r.val for r in product.collect()} == want


@pytest.mark.parametrize("all_pairs", [mx.gram])
def test_all_pairs_take_no_shuffled_copies_of_rows(spark, all_pairs):
    plan = all_pairs(random_sets(spark).withColumn("val", F.lit(1.0)))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("k", [1, 2, 3])
def test_path_counts_equal_brute_force(spark, k, tmp_path):
    from weft.plans import matrix_jobs

    edges = [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (1, 1, 1.0), (2, 1, None), (2, 1, 1.0), (4, 2, 3.0), (4, 3, 0.0)]
    for hub_follower in range(5, 12):
        edges.append((hub_follower, 2, 1.0))
    table = tmp_path / "tables"
    spark.createDataFrame(edges, "user1 long, user2 long, rel double").write.parquet(str(table / "follow_edges.parquet"))
    adj = {}
    for a, b, w in edges:
        if w:
            adj.setdefault(a, set()).add(b)
    paths = {(a, a): 1 for a in set(adj) | {b for s in adj.values() for b in s}}
    for _ in range(k):
        nxt = {}
        for (a, m), n in paths.items():
            for b in adj.get(m, ()):
                nxt[(a, b)] = nxt.get((a, b), 0) + n
        paths = nxt
    got = {(r.user_a, r.user_b): r.paths for r in matrix_jobs.follow_path_counts(spark, str(table), k).collect()}
    assert got == paths


def test_chained_view_matches_functions(spark):
    a = cells(spark, [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 3.0), (3, 3, 1.0), (1, 3, -1.0)])
    m = mx.SparseMatrix(a)
    assert as_set(m.multiply(m.transpose()).df) == as_set(mx.multiply(a, mx.transpose(a)))
    assert as_set(m.gram().df) == as_set(mx.multiply(a, mx.transpose(a)))
    assert as_set(m.add(m.transpose()).subtract(m.transpose()).df) == as_set(a)
    assert as_set(m.binarize().hadamard(m.binarize()).df) == as_set(mx.binarize(a))
    assert as_set(m.row_sums()) == as_set(mx.row_sums(a))


@pytest.mark.parametrize("hub", [True, False])
@pytest.mark.parametrize("symmetric", [True, False])
def test_rows_shuffled_for_a_product(spark, monkeypatch, hub, symmetric):
    rnd = random.Random(4)
    rows = {(r, rnd.randint(1, 150)) for r in range(300) for _ in range(2)} | ({(r, 0) for r in range(300)} if hub else set())
    m = spark.createDataFrame([(r, c, 1.0) for r, c in rows], "row long, col long, val double")
    shuffled, deal = [], mx._in_blocks
    monkeypatch.setattr(mx, "_in_blocks", lambda df, *args: shuffled.append(df.count()) or deal(df, *args))
    got = (mx.gram(m, 50) if symmetric else mx.multiply(m, mx.transpose(m), 50)).collect()
    per_col = {}
    for r, c in rows:
        per_col.setdefault(c, set()).add(r)
    want = {}
    for members in per_col.values():
        for a in members:
            for b in members:
                want[a, b] = want.get((a, b), 0) + 1
    assert {(r.row, r.col): r.val for r in got} == want
    pairs = sum(len(x) ** 2 for x in per_col.values())
    copies = 2 * len(rows) * math.ceil(math.sqrt(pairs / 50))
    assert sum(shuffled) <= 1.1 * min(pairs, copies)
