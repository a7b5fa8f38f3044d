"""Exact top-k search by inner product, accumulated term by term.

Each dimension of the vectors is a term with a list of postings: the rows where
it is not zero, with their weights. For each of its non-zero terms, a query adds
its weight times the postings into an array with one score per row. No row is
skipped, so the result is exact.

Queries and rows travel in blocks, and each pair of blocks is one piece of work
that returns at most k rows per query. Each row is sent once per block of
queries and each query once per block of rows, so blocks are as large as memory
allows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table

# Numbers in a block of vectors: 32 MB, or 65,536 vectors of 64 dimensions.
BLOCK_NUMBERS = 1 << 22
# Smaller tables still get blocks of about this many rows, so that several tasks share them.
SHARED_ROWS = 8_192
TILE = 64


def postings(rows: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per term that occurs: its number, the rows that hold it and their weights."""
    listed = ((t, np.flatnonzero(rows[:, t])) for t in range(rows.shape[1]))
    return [(t, at, rows[at, t]) for t, at in listed if len(at)]


def best_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k highest scores of each query among other rows; ties go to the smaller id."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids, found = rows[order], row_ids[order], []
    lists = postings(rows)
    for at in range(0, len(queries), TILE):
        tile = queries[at:at + TILE]
        scores = np.zeros((len(rows), len(tile)), queries.dtype)
        for term, holders, weights in lists:
            if tile[:, term].any():
                scores[holders] += weights[:, None] * tile[:, term]
        for query_id, own in zip(query_ids[at:at + TILE], scores.T, strict=True):
            others = np.flatnonzero(row_ids != query_id)
            own = own[others]
            if len(own) > k:
                least = np.partition(own, -k)[-k]
                kept = np.flatnonzero(own >= least)
                others, own = others[kept], own[kept]
            top = np.argsort(-own, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": row_ids[others[top]], "score": own[top].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k rows with the highest inner product for each query row.

    ``vectors`` has vec_id and terms (an array of whole numbers, all of one
    length); ``is_query`` marks the query rows, which never match their own id.
    Returns query_id, rank from 1, vec_id and score, fewer than k rows only
    where there are fewer. Scores must stay below 2^63.

    Shorter vectors count as 0 in the dimensions they lack. Rows without an id
    or terms take no part. Repeated rows can each be matched; a query's id asks
    once, with the greatest vector if there are several. No rows give no matches.
    """
    vectors = vectors.where("vec_id is not null and terms is not null")
    total, asked, largest, width = vectors.agg(
        F.count("*"), F.count_if(is_query),
        F.max(F.greatest(F.abs(F.array_max("terms")), F.abs(F.array_min("terms")))), F.max(F.size("terms"))).first()
    width = max(width or 0, 1)
    most_rows = max(BLOCK_NUMBERS // width, 1)
    tasks = min(-(-total // SHARED_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    row_blocks, query_blocks = max(-(-total // most_rows), tasks, 1), max(-(-asked // most_rows), 1)
    # Single precision adds whole numbers exactly up to 2^24, double up to 2^53.
    most = (largest or 0) ** 2 * width
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64

    def block(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("terms"))
    vectors = vectors.withColumn("terms", F.concat("terms", padding))
    rows = vectors.select("vec_id", "terms", block(row_blocks).alias("row_block")).withColumn("query_block", every(query_blocks))
    asking = vectors.where(is_query).groupBy("vec_id").agg(F.max("terms").alias("terms"))
    queries = asking.select("vec_id", "terms", block(query_blocks).alias("query_block")).withColumn(
        "row_block", every(row_blocks))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_rows(np.array(queries["terms"].tolist(), kind), queries["vec_id"].to_numpy(),
                         np.array(rows["terms"].tolist(), kind), rows["vec_id"].to_numpy(), k)

    cell = ["row_block", "query_block"]
    partial = queries.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_terms(scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; NULL for vectors with missing or non-finite components."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)))


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by whole-number inner product, of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_terms().alias("terms")).where("terms is not null")
    return top_matches(cut_lineage(vectors), F.col("vec_id") % 20 == 0)
