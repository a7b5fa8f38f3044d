"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents link when their sets of 5-word shingles have a Jaccard similarity
of at least 0.8. If the shingles of all sets are sorted in one order, two such
sets must share one among their first fifth (the prefix). Rare shingles come
first in that order, so prefixes of unrelated documents hardly ever meet. For
all but short documents the order starts with a fixed part of all shingles, by
hash, that is large enough for the prefixes; only these are counted and moved.

A large group of copies has far too many pairs to list. So every set is first
compared with one leader per prefix shingle it has, which joins such groups
with few comparisons; then only pairs of sets that are still in different
groups are compared. Length, positional and suffix filters drop most of them
before their texts are read, and each pair left is verified once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.batches import small_batches
from menuscope.llm.selection import possibly_in, with_ids, without_ids
from menuscope.operators.components import connected_components
from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table

WORDS = 5
# Long sets are ordered by the hashes below FIRST first; sets of up to SHORT shingles list them all.
FIRST = int(0.3 * (1 << 64))
SHORT = 100
SIGNATURE_BITS = 512
SETS = "doc_id long, set_id long, n_shingles long, n_first int, shingles array<long>, signature array<long>"


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; of all words at once if there are fewer than five."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    count = len(words) - size + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ mixed >> np.uint64(32))


def prefix_length(n: int) -> int:
    """How many first shingles of a set of ``n`` must contain one of any similar set."""
    return n - (4 * n + 4) // 5 + 1


def listed_shingles(found: np.ndarray) -> np.ndarray:
    """The shingles by which a set is compared, marked in the last bit by the order they belong to.

    Similar sets differ in size by a fifth at most, so two of them always share
    an order: the one of short sets (1), of long sets (0), or both.
    """
    listed, first = [], int(np.searchsorted(found, np.uint64(FIRST)))
    if len(found) * 4 <= SHORT * 5:
        listed.append(found | np.uint64(1))
    if len(found) > SHORT:
        listed.append((found[:first] if first >= prefix_length(len(found)) else found) & ~np.uint64(1))
    return np.concatenate(listed)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingle_set(text)
            cells = (found >> np.uint64(8)) & np.uint64(SIGNATURE_BITS - 1)
            odd = np.bincount(cells.astype(np.int64), minlength=SIGNATURE_BITS) & 1
            rows.append((np.int64(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)), len(found),
                         int(np.searchsorted(found, np.uint64(FIRST))), listed_shingles(found).view(np.int64),
                         np.packbits(odd.astype(np.uint8)).view(np.int64)))
        made = pd.DataFrame(rows, columns=["set_id", "n_shingles", "n_first", "shingles", "signature"])
        made.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
        yield made


def distinct_sets(sets: DataFrame) -> DataFrame:
    """One row per set_id. Only sets that may repeat are shuffled; copies meet where they are read."""
    copied = sets.groupBy("set_id").count().where("count > 1").select("set_id")
    return possibly_in(sets, copied, "left_anti").unionByName(possibly_in(sets, copied).dropDuplicates(["set_id"]))


def prefixes(sets: DataFrame) -> DataFrame:
    """Prefix shingles that some other set has too, with their place in their set's order.

    ``sets`` has one row per set. Shingles of a single set only take up places.
    """
    rows = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared = cut_lineage(rows.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1"))
    # A frequent shingle is one stored row here, so adaptive execution can split the other side of the join.
    short = F.col("shingle").bitwiseAND(1) == 1
    late = ~short & ~F.col("shingle").between(0, FIRST - 1)
    held = rows.join(shared.hint("merge"), "shingle").groupBy("set_id", short.alias("short")).agg(
        F.sort_array(F.collect_list(F.struct(late.alias("late"), "documents", "shingle"))).alias("held"))
    sizes = sets.select("set_id", "n_shingles", "n_first", "signature")
    early = F.size(F.filter("held", lambda x: ~x["late"]))
    listed = held.join(sizes, "set_id").withColumns({
        "early": early, "n_first": F.when(F.col("short"), F.col("n_shingles")).otherwise(F.col("n_first"))}).select(
        "*", F.posexplode("held").alias("nth", "item"))
    # Before a shared shingle stand the unshared ones of its part, and all of the part before.
    place = F.when(~F.col("item.late"), F.col("n_first") - F.col("early") + F.col("nth")).otherwise(
        F.col("n_shingles") - F.size("held") + F.col("nth"))
    least = F.floor((4 * F.col("n_shingles") + 4) / 5)
    return (listed.withColumn("place", place).where(F.col("place") <= F.col("n_shingles") - least)
            .select(F.col("item.shingle").alias("shingle"), "set_id", "n_shingles", "place", "signature"))


def _may_link(a: str, b: str) -> Column:
    """Length, positional and suffix filters for two sets that share a shingle.

    The suffix filter compares, for each of many hash cells, whether the sets
    have an odd number of shingles there: each difference is a shingle apart.
    """
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    shared_at_most = F.least(n_a - F.col(f"{a}.place"), n_b - F.col(f"{b}.place"))
    apart_at_least = reduce(Column.__add__, (
        F.bit_count(F.col(f"{a}.signature")[k].bitwiseXOR(F.col(f"{b}.signature")[k])) for k in range(SIGNATURE_BITS // 64)))
    return ((5 * n_a >= 4 * n_b) & (5 * n_b >= 4 * n_a) & (9 * shared_at_most >= 4 * (n_a + n_b))
            & (9 * apart_at_least <= n_a + n_b))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose whole texts have a similarity of at least 0.8."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            last, other, linked = None, None, []
            for text_a, b, text_b in zip(batch["text_a"], batch["b"], batch["text_b"], strict=True):
                if b != last:
                    last, other = b, shingle_set(text_b)
                own = shingle_set(text_a)
                common = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(100 * common >= 80 * (len(own) + len(other) - common))
            yield batch.loc[np.array(linked, bool), ["a", "b"]]

    of_a = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    of_b = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return cut_lineage(pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long"))


def pairs_of(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group of each row of ``docs`` (doc_id, text; further columns are ignored).

    Returns doc_id, n_shingles (size of its set) and component_id, the smallest
    doc_id reachable over any number of links. Texts without words link with
    nothing. Shingles are compared by 64-bit hashes. An empty table gives no
    rows; rows that repeat a document get the same group.
    """
    small_batches(docs.sparkSession)
    made = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(_sets, SETS)
    every = cut_lineage(made)
    sets = every.where("n_shingles > 0")
    postings = cut_lineage(prefixes(distinct_sets(sets)))
    chosen = sets.join(postings.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    chosen = cut_lineage(chosen)
    texts = cut_lineage(with_ids(docs.select(F.col("doc_id").cast("long"), "text"), chosen.select("doc_id"))
                        .join(chosen, "doc_id").select("set_id", "text"))

    # The copy with the fewest shingles of its own has the lowest place: the middle of its group.
    leaders = postings.groupBy("shingle").agg(F.min(F.struct("place", "set_id")).alias("least")).select("shingle", "least.set_id")
    a, b = postings.alias("a"), postings.join(leaders, ["shingle", "set_id"], "left_semi").alias("b")
    near = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.set_id") != F.col("b.set_id")) & _may_link("a", "b"))
    tried = cut_lineage(pairs_of(near))
    links = verified(tried, texts)

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    # Only the narrow columns are grouped; signatures follow for shingles that still join two groups.
    grouped = cut_lineage(postings.select("shingle", "set_id").join(groups, "set_id", "left")
                          .withColumn("component", F.coalesce("component", "set_id")))
    mixed = grouped.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("shingle")
    open_postings = cut_lineage(postings.join(grouped.join(mixed, "shingle", "left_semi"), ["shingle", "set_id"]))
    a, b = open_postings.alias("a"), open_postings.alias("b")
    rest = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component")) & _may_link("a", "b"))
    # Pairs that were already found too different are not verified again.
    tried = tried.union(tried.select("b", "a"))
    links = links.unionByName(verified(pairs_of(rest).join(tried, ["a", "b"], "left_anti"), texts))

    # Stored, so that the join can split the copies of one set.
    groups = cut_lineage(connected_components(links).withColumnRenamed("node", "set_id"))
    found = cut_lineage(every.select("doc_id", "set_id", "n_shingles").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component")))
    # Stored, so that the join can split the documents of a large group.
    smallest = cut_lineage(found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return found.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents with only the smallest id of each group; all their columns stay."""
    dropped = cut_lineage(similar_groups(docs).where("doc_id <> component_id").select("doc_id").distinct())
    return without_ids(docs, dropped)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the corpus."""
    return similar_groups(read_table(spark, data_dir, "documents"))
