"""Exact deduplication against keyed streaming state.

A stream of fingerprints (SHA-256 of each text, its document id and the file
that holds it) updates state that is keyed by digest, kept on disk and never
expires. It holds, per text, how many documents have it, the one that stays and
where that one lies. Documents that meet a known digest are then compared byte
for byte, so equal digests alone never drop a document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.selection import possibly_in
from menuscope.llm.texts import lower_ascii, whole_text
from menuscope.session import checkpoint_root, cut_lineage
from menuscope.sources.tables import read_table

FINGERPRINTS = "doc_id long, text_sha256 string, located_in string"
# State is kept on disk; without preallocated files, since each of many partitions would take megabytes.
# A store is closed when its task ends, so that later jobs have its memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised() -> Column:
    """Texts count as equal when they differ only in the case of A-Z."""
    return lower_ascii(whole_text())


def new_state(spark: SparkSession) -> str:
    """A new folder for the state, on the file system that all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/exact-dedup-{uuid.uuid4().hex}"


def update_state(docs: DataFrame, state_dir: str) -> DataFrame:
    """Let the documents pass through the stream that keeps the state in ``state_dir``.

    Returns the state's texts: text_sha256, keep_id (the largest document id),
    located_in and group_size. A later call with the same folder adds its
    documents to those of earlier ones; a restart resumes from the checkpoint.
    """
    spark = docs.sparkSession
    arrived = docs.select(F.col("doc_id").cast("long"), F.sha2(normalised(), 256).alias("text_sha256"),
                          F.input_file_name().alias("located_in"))
    arrived.write.mode("append").parquet(f"{state_dir}/fingerprints")
    state = (spark.readStream.schema(FINGERPRINTS).parquet(f"{state_dir}/fingerprints").groupBy("text_sha256")
             .agg(F.max("doc_id").alias("keep_id"), F.max_by("located_in", "doc_id").alias("located_in"),
                  F.count("*").alias("group_size")))

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_dir}/texts/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).foreachBatch(store).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # A text changes its row whenever copies arrive; the last has seen the most.
    seen = F.struct("group_size", "keep_id", "located_in")
    return (spark.read.parquet(f"{state_dir}/texts").groupBy("text_sha256").agg(F.max(seen).alias("last"))
            .select("text_sha256", "last.keep_id", "last.located_in", "last.group_size"))


def shared_texts(docs: DataFrame, state_dir: str | None = None) -> tuple[DataFrame, str]:
    """Update the state; return its texts of several documents, compared byte for byte, and its folder.

    They are stored, so that a join with them can split the documents of a large group.
    """
    state_dir = state_dir or new_state(docs.sparkSession)
    shared = cut_lineage(update_state(docs, state_dir).where("group_size > 1"))
    check_bytes(docs, shared)
    return shared, state_dir


def repeated(docs: DataFrame, shared: DataFrame, others: bool = False) -> DataFrame:
    """Documents whose text may be one of ``shared``, or all ``others``, without a shuffle of texts."""
    keyed = docs.select(F.struct("*").alias("document"), F.sha2(normalised(), 256).alias("text_sha256"))
    return possibly_in(keyed, shared.select("text_sha256"), "left_anti" if others else "left_semi")


def check_bytes(docs: DataFrame, shared: DataFrame) -> None:
    """Compare the whole texts behind each repeated digest; raise if any differ.

    Copies are combined where they are read, so a large group costs one text per task.
    """
    text = lower_ascii(F.coalesce("document.text", F.lit("")))
    variants = repeated(docs, shared).groupBy("text_sha256", text.alias("text")).count()
    clash = variants.groupBy("text_sha256").count().where("count > 1").select("text_sha256").first()
    if clash:
        raise ValueError(f"different texts share the digest {clash[0]}")


def exact_duplicates(docs: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Verdict on each row of ``docs`` (doc_id, text; further columns are ignored).

    With the state of earlier calls, their documents are judged anew as well.
    Returns doc_id, keep_id (the largest id with the same text), group_size,
    kept and text_sha256. NULL texts equal empty ones. Rows that repeat a
    document count each in its group and get the same verdict.
    """
    shared, state_dir = shared_texts(docs, state_dir)
    arrived = docs.sparkSession.read.schema(FINGERPRINTS).parquet(f"{state_dir}/fingerprints")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return arrived.drop("located_in").join(shared, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, state_dir: str | None = None) -> DataFrame:
    """The documents with one row per text, that of the largest id; all their columns stay."""
    shared, _ = shared_texts(docs, state_dir)
    order = F.struct("document.doc_id", F.xxhash64("document"))
    single = repeated(docs, shared).groupBy("text_sha256").agg(F.max_by("document", order).alias("document"))
    return repeated(docs, shared, others=True).select("document.*").unionByName(single.select("document.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each text stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
