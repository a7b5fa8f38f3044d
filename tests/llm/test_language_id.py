"""Language identification: accuracy on held-out documents, rejection, odd texts."""

import os
import random

from pyspark.sql import functions as F

from menuscope.llm.language_id import document_languages, held_out, identify, learn_languages
from tests.conftest import TEST_DATA_DIR

ENGLISH = "the river runs down through the old town and under the stone bridge before it reaches the harbour"
GERMAN = "der Fluss fließt durch die alte Stadt und unter der steinernen Brücke hindurch bis zum Hafen"


def test_held_out_accuracy(spark):
    folder = os.path.join(TEST_DATA_DIR, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    right, rejected = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                F.sum(F.col("rejected").cast("int"))).first()
    assert right > 0.97 and rejected == 0


def test_rejects_other_languages_and_texts_without_letters(spark):
    known = [(" ".join(t.split()[i:] + t.split()[:i]) * 3, k) for t, k in ((ENGLISH, "en"), (GERMAN, "de")) for i in range(12)]
    languages = learn_languages(spark.createDataFrame([*known, (None, "en"), ("?", None), ("12", "en")], "text string, lang string"))
    texts = [ENGLISH, GERMAN, "река течёт через старый город под каменным мостом к гавани " * 5, "", None, "42 ?!", "the"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", identify(F.col("text"), languages).alias("r")).orderBy("i").collect()
    assert [r["r"]["lang_pred"] for r in rows[:2]] == ["en", "de"]
    assert [r["r"]["rejected"] for r in rows] == [False, False, True, True, True, True, False]
    assert [r["r"]["lang_pred"] for r in rows[3:6]] == ["und"] * 3


def test_nothing_to_learn_from(spark):
    languages = learn_languages(spark.createDataFrame([], "text string, lang string"))
    row = spark.createDataFrame([("some text",)], "text string").select(identify(F.col("text"), languages).alias("r")).first()
    assert row["r"]["lang_pred"] == "und" and row["r"]["rejected"]


def test_copies_do_not_crowd_out_other_texts(spark):
    english = [" ".join(ENGLISH.split()[i:] + ENGLISH.split()[:i]) for i in range(12)]
    known = spark.createDataFrame([(t, "en") for t in english] + [(GERMAN, "de")], "text string, lang string")
    copies = spark.range(50_000).select(F.lit("again and again the same words").alias("text"), F.lit("en").alias("lang"))
    languages = learn_languages(known.union(copies), per_language=13)
    row = spark.createDataFrame([(ENGLISH,)], "text string").select(identify(F.col("text"), languages).alias("r")).first()
    assert row["r"]["lang_pred"] == "en" and row["r"]["score"] > 0.9


def test_a_few_wrong_tags_do_not_switch_rejection_off(spark):
    docs = spark.read.parquet(os.path.join(TEST_DATA_DIR, "sf0.01", "documents.parquet"))
    # Made up for the test: Russian texts, some of them tagged as English.
    words = "река течёт через старый город под каменным мостом к гавани где стоят корабли и люди ждут утра".split()
    russian = [(i, " ".join(words[(i * 7 + j * j) % len(words)] for j in range(150))) for i in range(20)]
    russian = spark.createDataFrame(russian, "doc_id long, text string")
    wrong = russian.where("doc_id < 5").select("text", F.lit("en").alias("lang"))
    languages = learn_languages(docs.where(~held_out()).select("text", "lang").union(wrong))
    rejected = F.sum(identify(F.col("text"), languages)["rejected"].cast("int"))
    assert russian.where("doc_id >= 5").agg(rejected).first()[0] == 15
    assert docs.where(held_out()).agg(rejected).first()[0] == 0


def test_every_language_is_learned(spark):
    draw = random.Random(1)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(20)) for _ in range(1100)]
    docs = spark.createDataFrame([(t, f"x-{i}") for i, t in enumerate(texts)], "text string, lang string")
    found = docs.select("lang", identify(F.col("text"), learn_languages(docs)).alias("r"))
    assert found.where("r.lang_pred = lang and not r.rejected").count() == 1100
