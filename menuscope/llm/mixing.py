"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A source whose target is above its own
size has whole copies of all its documents taken for certain; what is left of
the target is a sample of fixed size, drawn without replacement: documents are
ranked by their random odds divided by their inclusion odds, and the first of
each source are taken up to its target. Longer documents have greater odds.

The cut of a source is found from a histogram of the ranks, so only the rows of
one histogram cell per source are ever sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from menuscope.llm.texts import whole_text, word_count
from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
CELLS = 4096
TYPICAL_WORDS = 500


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Sources in code point order (NULL last) take the weights in turn and divide
    ``share`` times all words. A target stops at ``most_copies`` times its
    source's size, and the excess goes to the others by weight. Sorting sources
    by the water level at which each is full gives the common level directly.
    The windows hold one row per source, never per document.
    """
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    full = sizes.select("source", "source_size", (F.col("source_size") * most_copies).alias("cap"),
                        F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).alias("weight"))
    by_level = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    after = by_level.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0))
    levels = full.withColumn("level", left / F.sum("weight").over(after))
    target = F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _random(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document alone, so reruns agree."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _rank() -> Column:
    """Random odds over a document's inclusion odds, mapped into 0 to 1 without changing their order.

    These odds are those of its source, times the square root of its length: a
    long document is likelier taken than a short one of the same source.
    """
    odds = F.sqrt((F.col("size") + 1) / TYPICAL_WORDS)
    inclusion = F.col("inclusion") * odds / (1 - F.col("inclusion") + F.col("inclusion") * odds)
    lucky, unlucky = F.col("random") * (1 - inclusion), (1 - F.col("random")) * inclusion
    return lucky / (lucky + unlucky)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs`` (doc_id, text, source; any further
    columns): ``document`` (the row as a struct), ``size`` in words,
    ``source_size``, ``target`` of its source and ``copies`` (0 to
    ``most_copies``). The words taken of a source differ from its target by at
    most half of one document. A NULL text has no words, a NULL source is a
    source of its own, and rows that repeat a document are taken together. An
    empty table gives no rows.
    """
    measured = docs.select(F.struct("*").alias("document"), "source", word_count(whole_text()).alias("size"),
                           _random(seed).alias("random"))
    sized = cut_lineage(measured.select("source", "size", "random"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = source_targets(sizes, weights, share, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = cut_lineage(wanted.withColumn("certain", F.floor(ratio)).withColumns(
        {"inclusion": ratio - F.col("certain"), "rest": F.col("target") - F.col("certain") * F.col("source_size")}))

    def of_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
        named = per_source.withColumnRenamed("source", "of")
        return rows.join(named, F.col("source").eqNullSafe(F.col("of")), how).drop("of")

    ranked = (of_source(sized, wanted.where("inclusion > 0")).withColumn("rank", _rank())
              .withColumn("cell", F.floor(F.col("rank") * CELLS)))
    cells = ranked.groupBy("source", "cell").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = W.partitionBy("source").orderBy("cell").rowsBetween(W.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    # The target falls into the last cell that starts at or before it.
    cut = cells.where("before <= rest").groupBy("source").agg(
        F.max("cell").alias("cut_cell"), F.max("before").alias("before"))
    inside = of_source(ranked, cut).where("cell = cut_cell").groupBy("source", "rank", "before", "rest").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(W.partitionBy("source").orderBy("rank"))
    last = (inside.withColumn("middle", F.col("before") + running - F.col("size") / 2)
            .where("middle <= rest").groupBy("source").agg(F.max("rank").alias("last")))
    # Without a document inside the cut cell, everything in the cells before it is taken.
    cuts = of_source(cut, last, "left").select("source", F.coalesce("last", F.col("cut_cell") / CELLS).alias("last"))
    taken = of_source(measured, cut_lineage(of_source(wanted, cuts, "left")))
    extra = F.when(F.col("inclusion") > 0, (_rank() <= F.col("last")).cast("int"))
    return taken.select("document", "size", "source_size", "target",
                        (F.col("certain") + F.coalesce(extra, F.lit(0))).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it."""
    mixed = mix_sources(docs, **settings).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
