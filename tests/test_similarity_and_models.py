"""Approximate and learned queries against brute force or held-out accuracy.

Menus and listings built here are made up for the tests.
"""

import itertools
import random
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from menuscope.operators import clusters, dishes, model, similarity
from menuscope.plans import jobs
from menuscope.schemas import STAGING_RESTAURANTS

from .conftest import data_dir


def _norm(s):
    return re.sub(r"\s+", " ", s).strip().lower()


def test_pairs_that_meet_by_chance_are_dropped_and_alike_ones_kept(spark):
    rnd = random.Random(11)
    sets = {}
    for r in range(40):
        names = rnd.sample(range(400), rnd.choice([5, 14, 60, 300]))
        sets[f"r{r}"] = names
        # As different as a pair of similarity 0.7 can be, or nearly.
        sets[f"r{r}c"] = names[:-(-len(names) * 7 // 10)]
    rows = spark.createDataFrame([(r, len(names), n) for r, names in sets.items() for n in names], "restaurant_id string, set_size long, n long")
    bits = rows.withColumn("_h", F.xxhash64("n")).groupBy("restaurant_id", "set_size").agg(*similarity._parity_bits("_h"))
    pairs = bits.alias("a").crossJoin(bits.alias("b")).where("a.restaurant_id < b.restaurant_id").select(
        "a.restaurant_id", F.col("b.restaurant_id").alias("other"), similarity._may_be_alike(0.7).alias("kept")).collect()
    alike = {(a, b) for a in sets for b in sets if a < b
             and 10 * len({*sets[a]} & {*sets[b]}) >= 7 * len({*sets[a]} | {*sets[b]})}
    kept = {(p[0], p[1]) for p in pairs if p.kept}
    assert len(alike) >= 40 and alike <= kept
    assert len(kept - alike) < (len(pairs) - len(alike)) / 20


def test_similar_menus_against_all_pairs(spark):
    rnd = random.Random(7)
    base = [f"dish {i}" for i in range(40)]
    menus = {}
    for r in range(30):
        core = rnd.sample(base, 12)
        menus[f"r{r:02d}"] = core
        # near copies: change 0, 1 or 3 names
        for c, changes in enumerate([0, 1, 3]):
            copy = core[changes:] + [f"other {r} {c} {i}" for i in range(changes)]
            menus[f"r{r:02d}c{c}"] = copy
    menus["tiny"] = ["dish 1", "dish 2"]  # below five names: never paired
    rows = [(rid, f"  {d.upper()} ", None, Decimal("1"), None, None)
            for rid, ds in menus.items() for d in ds]
    df = spark.createDataFrame(rows, "restaurant_id string, menu_item_name string, "
                               "menu_item_desc string, menu_item_price decimal(18,4), "
                               "menu_item_price_change decimal(18,4), uploaded_at timestamp_ntz")
    got = {(r.restaurant_a, r.restaurant_b): r.similarity
           for r in similarity.similar_menus(df).collect()}
    sets = {k: {_norm(d) for d in v} for k, v in menus.items() if len(set(v)) >= 5}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            assert (a, b) in got, (a, b, j)
        if (a, b) in got:
            assert j >= 0.7 and abs(got[(a, b)] - j) < 1e-9
    assert not any("tiny" in k for pair in got for k in pair)


def test_branches_with_equal_menus_pair_once(spark):
    branches = spark.range(300).select(F.format_string("b%04d", "id").alias("restaurant_id"))
    names = spark.createDataFrame([(f"dish {i}",) for i in range(8)], "menu_item_name string")
    near = spark.createDataFrame([("a", f"dish {i}") for i in range(9)], "restaurant_id string, menu_item_name string")
    menus = branches.join(names).select("restaurant_id", "menu_item_name").unionByName(near)
    found = similarity.similar_menus(menus)
    assert found.where("restaurant_a <> 'a'").agg(F.count("*"), F.min("similarity")).first()[:] == (300 * 299 // 2, 1.0)
    assert found.where("restaurant_a >= restaurant_b").isEmpty()
    assert found.count() == found.distinct().count()


def _components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = {}
    for rid, name, area in rows:
        find(rid)
        if name is None or area is None:
            continue
        by_key.setdefault((_norm(name), area), []).append(rid)
    for ids in by_key.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for rid in parent:
        groups.setdefault(find(rid), set()).add(rid)
    return {rid: (min(g), len(g)) for g in groups.values() if len(g) > 1 for rid in g}


def test_duplicate_groups_follow_renames(spark):
    t = "2024-01-01 08:00:00"
    rows = [("a", "Luma", "Mitte", "Thai", None, None, t),
            ("b", " luma", "Mitte", "Thai", None, None, t),
            ("b", "Nori", "Mitte", "Thai", None, None, t),
            ("c", "NORI ", "Mitte", "Thai", None, None, t),
            ("d", "Nori", "Pankow", "Thai", None, None, t),
            ("e", "Solo", "Mitte", "Thai", None, None, t)]
    df = spark.createDataFrame(rows, STAGING_RESTAURANTS)
    got = {r.restaurant_id: (r.group_id, r.group_size)
           for r in similarity.duplicate_listing_groups(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}


def test_duplicate_groups_on_generated_history(spark):
    df = jobs.staging_restaurants(spark, data_dir("sf0.1"))
    got = {r.restaurant_id: (r.group_id, r.group_size)
           for r in similarity.duplicate_listing_groups(df).collect()}
    rows = [(r.restaurant_id, r.restaurant_name, r.restaurant_area)
            for r in df.select("restaurant_id", "restaurant_name", "restaurant_area").collect()]
    assert got == _components(rows)


def _brute_bands(prices, counts, k):
    m = len(prices)
    best = None
    for cuts in itertools.combinations(range(1, m), min(k, m) - 1):
        edges = [0, *cuts, m]
        cost = 0.0
        for i, j in zip(edges, edges[1:]):
            x = np.repeat(prices[i:j], counts[i:j])
            cost += float(((x - x.mean()) ** 2).sum())
        if best is None or cost < best - 1e-9:
            best = cost
    return best


@pytest.mark.parametrize("seed", range(5))
def test_optimal_bands_match_exhaustive_search(seed):
    rnd = np.random.default_rng(seed)
    m = int(rnd.integers(1, 11))
    prices = np.sort(rnd.choice(np.arange(100, 3000), size=m, replace=False) / 100.0)
    counts = rnd.integers(1, 20, size=m)
    ranges = clusters.optimal_bands(prices, counts.astype(float), 4)
    cost = 0.0
    for i, j in ranges:
        x = np.repeat(prices[i:j + 1], counts[i:j + 1])
        cost += float(((x - x.mean()) ** 2).sum())
    assert len(ranges) == min(4, m)
    assert cost <= _brute_bands(prices, counts, 4) + 1e-7


def test_price_band_clusters_cover_all_items(spark):
    ov = jobs.current_overview(spark, data_dir("sf0.01"))
    bands = clusters.price_band_clusters(ov)
    per = {r.restaurant_cuisine: r["n"] for r in bands.groupBy("restaurant_cuisine")
           .agg(F.sum("items").alias("n")).collect()}
    want = {r.restaurant_cuisine: r["n"] for r in ov.filter(F.col("menu_item_price").isNotNull())
            .groupBy("restaurant_cuisine").agg(F.count("*").alias("n")).collect()}
    assert per == want


def test_cuisine_model_beats_majority(spark, scratch):
    ov = jobs.current_overview(spark, data_dir("sf0.01"))
    pred = model.cuisine_from_menu_model(ov, scratch + "/cuisine_model")
    truth = {r.restaurant_id: r.restaurant_cuisine
             for r in model.menu_examples(ov).select("restaurant_id", "restaurant_cuisine").collect()}
    rows = pred.collect()
    named = ov.where("menu_item_name is not null and restaurant_id rlike '[01]$'")
    assert sorted(r.restaurant_id for r in rows) == sorted(
        r.restaurant_id for r in named.select("restaurant_id").distinct().collect())
    labels = [truth[r.restaurant_id] for r in rows]
    accuracy = sum(r.predicted_cuisine == truth[r.restaurant_id] for r in rows) / len(rows)
    majority = Counter(labels).most_common(1)[0][1] / len(labels)
    assert accuracy >= majority + 0.15


def test_menu_without_words_stays_an_example(spark):
    ov = spark.createDataFrame([("r1", "thai", "***"), ("r2", "thai", "Pad 1")],
                               "restaurant_id string, restaurant_cuisine string, menu_item_name string")
    sizes = {r.restaurant_id: r.features.numNonzeros() for r in model.menu_examples(ov).collect()}
    assert sizes == {"r1": 0, "r2": 2}


def test_sketches_within_bounds(spark):
    mc = jobs.current_menu(spark, data_dir("sf0.01"))
    ov = jobs.current_overview(spark, data_dir("sf0.01"))
    est = {r.restaurant_cuisine: r.distinct_dishes_estimate
           for r in dishes.approx_distinct_dishes_by_cuisine(ov).collect()}
    exact = {r.restaurant_cuisine: r["n"] for r in dishes.with_dish_name(
        ov.filter(F.col("menu_item_name").isNotNull())).groupBy("restaurant_cuisine")
        .agg(F.count_distinct("dish_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    names = [_norm(r.menu_item_name) for r in mc.select("menu_item_name").collect()]
    counts, n = Counter(names), len(names)
    got = {r.dish_name: r.estimated_items for r in dishes.approx_frequent_dish_names(mc).collect()}
    assert {d for d, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert all(counts[d] >= 0.0025 * n and abs(got[d] - counts[d]) <= 0.0005 * n for d in got)


def test_approx_quantiles_within_rank_error(spark):
    import math
    from menuscope.operators import reports
    ov = jobs.current_overview(spark, data_dir("sf0.01"))
    prices = {}
    for r in ov.filter(F.col("menu_item_price").isNotNull()).select(
            "restaurant_cuisine", "menu_item_price").collect():
        prices.setdefault(r.restaurant_cuisine, []).append(r.menu_item_price)
    got = reports.approx_price_quantiles_by_cuisine(ov).collect()
    assert {r.restaurant_cuisine for r in got} == set(prices)
    for r in got:
        xs = sorted(prices[r.restaurant_cuisine])
        n = len(xs)
        assert r.items == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in [(0.5, r.median_price), (0.9, r.p90_price)]:
            exact = math.ceil(q * n)
            allowed = {xs[p - 1] for p in range(max(1, exact - slack), min(n, exact + slack) + 1)}
            assert value in allowed, (r.restaurant_cuisine, q)
