"""Toxicity: restored disguises, accuracy on held-out documents, odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from menuscope.llm.toxicity import Restorer, character_model, document_toxicity, score_toxicity
from tests.conftest import TEST_DATA_DIR

# Insults and sentences made up for the test.
INSULTS = ["blorfed", "snargle", "quimpot"]
WORDS = "the river runs down through old town and under a stone bridge before it reaches our harbour in rain".split()
DISGUISED = {"you snarg1e": "you snargle", "q u i m p o t": "quimpot", "bl0rf3d!": "blorfed", "snaaaargle": "snargle", "b.l.o.r.f.e.d": "blorfed",
             "the old town, in rain.": "the old town, in rain.", "": "", "a - b": "a - b"}


def documents(spark, number=500):
    draw, rows = random.Random(4), []
    for i in range(number):
        words = draw.choices(WORDS, k=draw.randrange(5, 60))
        if i % 5 == 0:
            words.insert(draw.randrange(len(words)), INSULTS[i // 5 % 3])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguises_are_restored_and_scored(spark):
    docs = documents(spark)
    restore = Restorer(character_model(docs))
    for text, meant in DISGUISED.items():
        assert restore(text).rstrip("!") == meant
    asked = [(1000 + i, t) for i, t in enumerate([*DISGUISED, None, "a " * 50_000, "old town " * 3000 + "quimp0t"])] + [(None, "snargle")] * 2
    table = docs.unionByName(spark.createDataFrame([(*r, 0) for r in asked], docs.schema)).withColumn("score", F.lit("x"))
    rows = score_toxicity(table, docs, docs).collect()
    toxic = {*range(0, 500, 5), 1000, 1001, 1002, 1003, 1004, 1000 + len(DISGUISED) + 2, None}
    assert len(rows) == 500 + len(asked) and all((r["score"] >= 0.7) == (r["doc_id"] in toxic) for r in rows)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, 20)
    assert {r["score"] for r in score_toxicity(docs, docs, docs.limit(0)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), docs, docs).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(TEST_DATA_DIR, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out and toxic is not null")
    share = {r["toxic"]: r["share"] for r in found.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert share[1] > 0.7 and share[0] == pytest.approx(0, abs=0.005)
