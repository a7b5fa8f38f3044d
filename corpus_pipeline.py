"""From raw documents to packed training sequences.

The stages run in order, each over everything the one before kept: documents in
no known language go, then exact copies, then all but one of each group of near
duplicates; sources are mixed to their target weights, and the mix is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.exact_dedup import without_copies
from menuscope.llm.language_id import held_out, identify, learn_languages
from menuscope.llm.mixing import mixed_documents
from menuscope.llm.near_duplicates import one_of_each_group
from menuscope.llm.packing import RANKS_FILE, pack
from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what language identification rejects: texts unlike any learned language, or without letters."""
    languages = learn_languages(docs.where(~held_out()))
    judged = docs.select(F.struct("*").alias("document"), identify(F.col("text"), languages).alias("found"))
    return judged.where(~F.col("found.rejected")).select("document.*")


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per text."""
    return without_copies(docs)


def single_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near duplicates."""
    return one_of_each_group(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample the documents of each source to its target weight."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of all documents with their places in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", single_copies),
    ("near_duplicates", single_near_copies),
    ("source_mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
