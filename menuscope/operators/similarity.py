"""Finding restaurants that look alike: similar menus and duplicate listings.

Similar menus use MinHash with banding: each restaurant's dish-name set gets
``bands * rows`` min-hashes, computed by aggregation (partial, so a food hall
with thousands of dishes is reduced before the shuffle); restaurants sharing a
band signature are compared by a short summary of their sets, and those that may
be alike become candidate pairs. Each candidate's similarity is then computed
exactly from the two sets. Pairs are never formed per group of shared dishes, so
a dish on every menu creates no work.

Duplicate listings are the connected components of the graph linking a
restaurant id to each (normalised name, district) it was listed under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import normalize_name
from ..session import cut_lineage
from .components import connected_components

# 64-bit words of a set's parity bits.
PARITY_WORDS = 4


def menu_sets(menu_current: DataFrame, min_names: int = 5) -> DataFrame:
    """(restaurant_id, dish_name) of restaurants with at least ``min_names`` names."""
    pairs = menu_current.select("restaurant_id",
                                normalize_name("menu_item_name").alias("dish_name")).distinct()
    sizes = pairs.groupBy("restaurant_id").agg(F.count("*").alias("set_size"))
    return pairs.join(sizes.filter(F.col("set_size") >= min_names), "restaurant_id")


def _parity_bits(name_hash: str) -> list[Column]:
    """Aggregates: for each of some hundred bits, whether an odd number of names falls on it.

    Two sets differ in at least as many names as their bits differ.
    """
    bit = f"shiftleft(1L, cast({name_hash} & 63 as int))"
    return [F.bit_xor(F.expr(f"if(shiftright({name_hash}, 6) & {PARITY_WORDS - 1} = {w}, {bit}, 0L)")).alias(f"p{w}")
            for w in range(PARITY_WORDS)]


def _may_be_alike(min_similarity: float) -> Column:
    """Whether sets ``a`` and ``b`` can be that similar, by their sizes and parity bits; never false for a pair that is."""
    differing = sum((F.bit_count(F.col(f"a.p{w}").bitwiseXOR(F.col(f"b.p{w}"))) for w in range(PARITY_WORDS)), F.lit(0))
    names = F.col("a.set_size") + F.col("b.set_size")
    rounding = 1e-6
    return ((differing * F.lit(1 + min_similarity) <= names * F.lit(1 - min_similarity) + F.lit(rounding))
            & (F.least("a.set_size", "b.set_size") >= F.greatest("a.set_size", "b.set_size") * F.lit(min_similarity) - F.lit(rounding)))


def similar_menus(menu_current: DataFrame, min_similarity: float = 0.7, bands: int = 20,
                  rows: int = 5, min_names: int = 5) -> DataFrame:
    """Pairs of restaurants whose dish-name sets have Jaccard similarity at least
    ``min_similarity`` among MinHash candidates.

    A pair of similarity s becomes a candidate with probability
    1 - (1 - s^rows)^bands: with 20 bands of 5 rows, a pair at 0.9 is missed
    with probability about 2e-8. Reported similarities are exact.

    Restaurants with equal menus, such as the branches of a chain, are compared
    as one; their pairs are formed only in the result. Most restaurants that share
    a signature by chance are told apart inside the join, before they are stored as pairs.
    """
    named = cut_lineage(menu_sets(menu_current, min_names))
    name_hash = F.xxhash64("dish_name")
    menus = named.groupBy("restaurant_id", "set_size").agg(
        F.bit_xor(name_hash).alias("x"), F.bit_xor(F.xxhash64(F.lit("second"), name_hash)).alias("y"))
    first = menus.groupBy("set_size", "x", "y").agg(F.min("restaurant_id").alias("menu"))
    members = menus.join(first, ["set_size", "x", "y"]).select("menu", "restaurant_id")
    sets = named.join(first.select(F.col("menu").alias("restaurant_id")), "restaurant_id", "left_semi")
    n = bands * rows
    # Hash each name once; the n hash functions are seeded re-hashes of that value.
    hashed = sets.select("restaurant_id", "set_size", F.xxhash64("dish_name").alias("_h"))
    hashes = [F.xxhash64(F.lit(i), F.col("_h")) for i in range(n)]
    mins = hashed.groupBy("restaurant_id", "set_size").agg(*[F.min(h).alias(f"m{i}") for i, h in enumerate(hashes)], *_parity_bits("_h"))
    band_sigs = F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)]).alias("sig"))
        for b in range(bands)]))
    summary = ["restaurant_id", "set_size", *(f"p{w}" for w in range(PARITY_WORDS))]
    signatures = cut_lineage(mins.select(*summary, band_sigs.alias("s")).select(*summary, "s.*"))
    a, b = signatures.alias("a"), signatures.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.sig") == F.col("b.sig"))
                         & (F.col("a.restaurant_id") < F.col("b.restaurant_id")) & _may_be_alike(min_similarity))
                  .select(F.col("a.restaurant_id").alias("restaurant_a"),
                          F.col("b.restaurant_id").alias("restaurant_b"))
                  .distinct())
    sa = sets.select(F.col("restaurant_id").alias("restaurant_a"), "dish_name",
                     F.col("set_size").alias("size_a"))
    sb = sets.select(F.col("restaurant_id").alias("restaurant_b"), "dish_name")
    sizes_b = sets.select(F.col("restaurant_id").alias("restaurant_b"),
                          F.col("set_size").alias("size_b")).distinct()
    shared = (candidates.join(sa, "restaurant_a").join(sb, ["restaurant_b", "dish_name"])
              .groupBy("restaurant_a", "restaurant_b", "size_a")
              .agg(F.count("*").alias("shared")))
    scored = shared.join(sizes_b, "restaurant_b").select(
        "restaurant_a", "restaurant_b",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity"))
    alike = scored.filter(F.col("similarity") >= min_similarity).unionByName(
        first.select(F.col("menu").alias("restaurant_a"), F.col("menu").alias("restaurant_b"), F.lit(1.0).alias("similarity")))
    of_a = members.select(F.col("menu").alias("restaurant_a"), F.col("restaurant_id").alias("one"))
    of_b = members.select(F.col("menu").alias("restaurant_b"), F.col("restaurant_id").alias("other"))
    return (alike.join(of_a, "restaurant_a").join(of_b, "restaurant_b")
            .filter((F.col("restaurant_a") != F.col("restaurant_b")) | (F.col("one") < F.col("other")))
            .select(F.least("one", "other").alias("restaurant_a"), F.greatest("one", "other").alias("restaurant_b"),
                    "similarity"))


def duplicate_listing_groups(staging_restaurants: DataFrame) -> DataFrame:
    """Restaurant ids that share a (normalised name, district) with another id,
    directly or through a chain of such links of any length, grouped by component."""
    listed = (staging_restaurants
              .select("restaurant_id",
                      # NULL when either part is NULL: such a row links nothing.
                      F.concat(normalize_name("restaurant_name"), F.lit("\u0001"),
                               F.col("restaurant_area")).alias("link"))
              .filter(F.col("restaurant_id").isNotNull() & F.col("link").isNotNull())
              .distinct())
    # Linking each id to the smallest one of its name and district suffices.
    first = listed.groupBy("link").agg(F.min("restaurant_id").alias("first_id"))
    groups = connected_components(listed.join(first, "link").select("restaurant_id", "first_id"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return (groups.join(sizes.filter(F.col("group_size") >= 2), "component")
            .select(F.col("node").alias("restaurant_id"), F.col("component").alias("group_id"), "group_size"))
