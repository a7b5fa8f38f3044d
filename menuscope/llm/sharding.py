"""Splitting a corpus into shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards. It starts with one empty prefix, and
only a shard that holds more bytes than the limit is split, on the next bit of
the hash. Documents therefore keep their shard when others grow elsewhere.

The directory is worked out from byte counts per prefix, several bits at a
time, so a document takes part in a further pass only while its shard is still
too large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.texts import whole_text
from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table

LIMIT_BYTES = 16 * 1024 * 1024
STEP_BITS = 8


def _bits(step: int) -> Column:
    """Bits ``STEP_BITS * step`` onwards of the key: first the document's hash, then its row's."""
    words, per_word = ["hash", "row_hash"], 64 // STEP_BITS
    shift = 64 - STEP_BITS * (step % per_word + 1)
    return F.shiftrightunsigned(words[step // per_word], shift).bitwiseAND((1 << STEP_BITS) - 1)


def _prefix(parent: Column, bits: Column, depth: Column) -> Column:
    """The parent's prefix and the first ``depth`` of the next bits, as text of 0 and 1."""
    return F.concat(parent, F.substring(F.lpad(F.bin(bits), STEP_BITS, "0"), F.lit(1), depth))


def assign_shards(docs: DataFrame, limit_bytes: int = LIMIT_BYTES) -> DataFrame:
    """The shard of each document.

    Returns one row per row of ``docs`` (doc_id, text; further columns are
    ignored): doc_id, n_bytes, shard (the hash prefix as text of 0 and 1, empty
    if everything fits one shard) and shard_bytes. No shard exceeds
    ``limit_bytes`` unless it is a single document that does. A NULL text has no
    bytes. Rows that repeat a document are dealt by their place in the table
    once their common hash is used up. An empty table gives no rows.
    """
    rows = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                       F.xxhash64("doc_id", "text").alias("hash"),
                       F.xxhash64(F.monotonically_increasing_id()).alias("row_hash"))
    pending = cut_lineage(rows).withColumn("parent", F.lit(""))
    done = []
    for step in range(2 * 64 // STEP_BITS):
        leaves = pending.groupBy("parent", _bits(step).alias("bits")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        depths = leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(STEP_BITS))))
        prefixes = (depths.groupBy(_prefix(F.col("parent"), F.col("bits"), F.col("depth")).alias("shard"), "parent", "depth")
                    .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")))
        fitting = prefixes.where((F.col("shard_bytes") <= limit_bytes) | (F.col("shard_rows") == 1))
        # The shortest prefix that fits is the shard; a leaf without one is split further.
        choice = (depths.select("parent", "bits", _prefix(F.col("parent"), F.col("bits"), F.col("depth")).alias("shard"))
                  .join(fitting.select("shard", "shard_bytes", "depth"), "shard", "left")
                  .groupBy("parent", "bits")
                  .agg(F.min(F.when(F.col("depth").isNotNull(), F.struct("depth", "shard", "shard_bytes"))).alias("fit")))
        directory = cut_lineage(choice)
        placed = pending.withColumn("bits", _bits(step)).join(directory, ["parent", "bits"])
        done.append(placed.where("fit is not null").select("doc_id", "n_bytes", "fit.shard", "fit.shard_bytes"))
        if directory.where("fit is null").isEmpty():
            break
        pending = cut_lineage(placed.where("fit is null").withColumn(
            "parent", _prefix(F.col("parent"), F.col("bits"), F.lit(STEP_BITS))).drop("bits", "fit"))
    return reduce(DataFrame.unionByName, done)


def write_shards(docs: DataFrame, path: str, limit_bytes: int = LIMIT_BYTES) -> None:
    """Write the documents to ``path``, one folder per shard. Needs unique ids."""
    shards = assign_shards(docs, limit_bytes).select("doc_id", "shard")
    (docs.join(shards, "doc_id").withColumn("shard", F.concat(F.lit("p"), "shard"))
     .repartition("shard").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document of the corpus."""
    return assign_shards(read_table(spark, data_dir, "documents"))
