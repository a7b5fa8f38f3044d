"""Toxicity of documents, also where insults are disguised.

A disguise is seen as noise on what was meant: letters replaced by digits and
signs, repeated, or set apart. Each suspicious stretch of a text is a lattice of
the letters it may stand for, and the likeliest way through it under a character
model of the whole corpus restores it. Words, and the beginnings they share with
their inflected forms, then tell how toxic the restored text is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.batches import small_batches
from menuscope.llm.quality import Logistic
from menuscope.llm.selection import drawn, with_ids
from menuscope.llm.texts import whole_text
from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table

# Letters that a digit or sign may stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = " \t.-_*~"
# Costs, in nats, of what the noisy channel does: disguise a letter, repeat it often or once, set it apart,
# or leave a sign or a gap as it is.
DISGUISED, REPEATED, LOST, APART, KEPT_SIGN, KEPT_GAP = 1.0, 0.7, 2.0, 0.3, 6.0, 4.0
BREAK, OTHER, SYMBOLS = 0, 27, 28
CODES = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else OTHER if b >= 128 else BREAK for b in range(256)])
CHUNK = 1 << 20
# Single characters in a row, or anything else between blanks.
STRETCH = re.compile(r"(?<!\S)\S(?:[ \t]+\S){3,}(?!\S)|\S+")
SUSPICIOUS = re.compile(r"[^\W\d_][013457890@$!|+]+[^\W\d_]|^\W*[013457890@$!|+]+[^\W\d_]{2}|[^\W\d_][01345789@$|+]+\W*$"
                        r"|([^\W\d_])\1\1|(?:(?<![^\W_])[^\W_][\s.\-_*~]+){3}")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
MOST_LABELLED = 20_000
MOST_FEATURES = 5_000
LEAST_DOCUMENTS = 4
TOXIC_FROM = 0.7
REMEMBERED = 1 << 15


def character_model(docs: DataFrame) -> np.ndarray:
    """Cost of each letter after two others, from the trigrams of every whole text.

    Letters are a to z in either case, ``OTHER`` for a byte of another alphabet
    and ``BREAK`` for the rest. What stands before a break doesn't matter.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                data = b"  " + text.encode("utf-8", "replace") + b" "
                for at in range(0, len(data) - 2, CHUNK):
                    codes = CODES[np.frombuffer(data, np.uint8, min(CHUNK + 2, len(data) - at), at)]
                    counts += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS ** 3)
        found = counts.nonzero()[0]
        yield pd.DataFrame({"gram": found, "times": counts[found]})

    rows = docs.select(whole_text().alias("text")).mapInPandas(count, "gram int, times long").groupBy("gram").agg(
        F.sum("times").alias("times")).collect()  # SYMBOLS ** 3 rows at most
    counts = np.zeros(SYMBOLS ** 3)
    counts[[r["gram"] for r in rows]] = [r["times"] for r in rows]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    counts[:, BREAK] = counts[:, BREAK].sum(axis=0)
    pairs = counts.sum(axis=0) + 0.1
    pairs /= pairs.sum(axis=1, keepdims=True)
    return -np.log((counts + 5 * pairs) / (counts.sum(axis=2, keepdims=True) + 5))


def _symbol(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else OTHER if char.isalpha() else BREAK


def lattice(stretch: str) -> Iterator[list[tuple[str, float]]]:
    """For each run of equal characters, what it may stand for and the cost of that."""
    runs = [(m[1], len(m[0])) for m in re.finditer(r"(?s)(.)\1*", stretch)]
    for k, (char, length) in enumerate(runs):
        letters = char if char.isalpha() else DISGUISES.get(char, "")
        cost = 0.0 if char.isalpha() else DISGUISED
        ways = [(letter, cost + (0.0, LOST, REPEATED)[min(length, 3) - 1]) for letter in letters]
        ways += [(letter * 2, cost + REPEATED * (length > 2)) for letter in letters if length > 1]
        if not char.isalpha():
            closing = char == "!" and k == len(runs) - 1
            ways.append((char * length, KEPT_SIGN if letters and not closing else KEPT_GAP if char in SEPARATORS else 0.0))
        if char in SEPARATORS and 0 < k < len(runs) - 1:
            ways.append(("", APART))
        yield ways


def decode(stretch: str, model: list[list[list[float]]]) -> str:
    """The likeliest text behind a disguised stretch, in lower case (Viterbi)."""
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(BREAK, BREAK): (0.0, None)}
    for ways in lattice(stretch.lower()):
        longer: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, path) in paths.items():
            for text, extra in ways:
                x, y, total = a, b, cost + extra
                for char in text[:2]:
                    z = _symbol(char)
                    total += model[x][y][z]
                    x, y = y, z
                if (x, y) not in longer or total < longer[x, y][0]:
                    longer[x, y] = total, (path, text)
        paths = longer
    ends = [(cost + model[a][b][BREAK], k, path) for k, ((a, b), (cost, path)) in enumerate(paths.items())]
    path = min(ends)[2]
    found = []
    while path:
        path, text = path
        found.append(text)
    return "".join(reversed(found))


class Restorer:
    """Replaces the disguised stretches of a text and leaves the rest as it is.

    What a stretch stands for is remembered per process, not sent along with the model.
    """

    def __init__(self, model: np.ndarray):
        self.model, self.plain = model, None

    def __getstate__(self) -> dict:
        return {"model": self.model, "plain": None}

    def __call__(self, text: str) -> str:
        if not self.plain:
            costs = self.model.tolist()
            self.plain = lru_cache(REMEMBERED)(lambda stretch: decode(stretch, costs) if SUSPICIOUS.search(stretch) else stretch)
        return STRETCH.sub(lambda found: self.plain(found[0]), text)


def features(text: str) -> set[str]:
    """Different words of a text, and the beginnings (marked by a hyphen) of longer ones."""
    words = set(WORD.findall(text.lower()))
    return words.union(f"{w[:size]}-" for size in STEMS for w in words if len(w) > size)


class Toxicity:
    """What was learned: evidence of telling features, and how evidence makes a score."""

    def __init__(self, evidence: dict[str, float], share: float):
        self.evidence, self.share, self.scale = evidence, share, None

    def view(self, found: set[str]) -> list[float]:
        """The strongest evidence, as one insult is enough however long the text is, and how much there is."""
        known = [self.evidence[x] for x in found & self.evidence.keys()]
        return [max(known, default=0.0), min(sum(known), 20.0), np.log1p(len(known))]

    def calibrate(self, views: list[list[float]], toxic: np.ndarray, weight: np.ndarray) -> None:
        if len(set(toxic)) == 2:
            self.scale = Logistic(np.array(views), toxic, weight)

    def score(self, texts: list[set[str]]) -> np.ndarray:
        if not self.scale or not texts:
            return np.full(len(texts), self.share)
        return self.scale.score(np.array([self.view(x) for x in texts]))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` labelled documents with different texts, half of each label if there are enough.

    Returns doc_id, text, toxic and weight (how many different texts each stands for).
    """
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64(whole_text()).alias("key")).join(known, "doc_id")
    texts = cut_lineage(keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")))
    shares = {r["toxic"]: min(1.0, most / 2 / r["count"]) for r in texts.groupBy("toxic").count().collect()}  # one row per label
    share = F.when(F.col("toxic") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    chosen = cut_lineage(texts.where(drawn(share, F.lit(3), "key")).select("doc_id", "toxic", (1 / share).alias("weight")))
    picked = with_ids(docs.select(F.col("doc_id").cast("long"), "text"), chosen.select("doc_id")).dropDuplicates(["doc_id"])
    return picked.join(chosen, "doc_id")


def learn_toxicity(docs: DataFrame, labels: DataFrame, restore: Callable[[str], str], most: int = MOST_LABELLED) -> Toxicity:
    """Learn from labelled documents; three quarters give the evidence, the others calibrate the score."""

    def see(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(found=[sorted(features(restore(x or ""))) for x in batch["text"]]).drop(columns="text")

    seen = cut_lineage(labelled_sample(docs, labels, most).mapInPandas(see, "doc_id long, toxic int, weight double, found array<string>")
                       .withColumn("held", drawn(0.25, F.lit(4), "doc_id")))
    sums = {r["toxic"]: r["weight"] for r in seen.groupBy("toxic").agg(F.sum("weight").alias("weight")).collect()}
    share = sums.get(1, 0.0) / sum(sums.values()) if sums else 0.5
    learning = seen.where("not held")
    totals = {r["toxic"]: r["count"] for r in learning.groupBy("toxic").count().collect()}
    toxic, clean = F.col("toxic_texts") + 0.5, F.col("clean_texts") + 0.5
    ratio = F.log(toxic / (totals.get(1, 0) + 1)) - F.log(clean / (totals.get(0, 0) + 1))
    # A feature counts as evidence by how often it must at least be more frequent in toxic texts.
    telling = (learning.select("toxic", F.explode("found").alias("feature")).groupBy("feature")
               .agg(F.sum("toxic").alias("toxic_texts"), F.sum(1 - F.col("toxic")).alias("clean_texts"))
               .where(F.col("toxic_texts") >= LEAST_DOCUMENTS)
               .select("feature", (ratio - 1.5 * F.sqrt(1 / toxic + 1 / clean)).alias("evidence")).where("evidence > 1")
               .orderBy(F.desc("evidence"), "feature").limit(MOST_FEATURES))
    learned = Toxicity({r["feature"]: r["evidence"] for r in telling.collect()}, share)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(view=[learned.view(set(x)) for x in batch["found"]])[["doc_id", "toxic", "weight", "view"]]

    held = seen.where("held").mapInPandas(look, "doc_id long, toxic int, weight double, view array<double>").orderBy("doc_id").toPandas()
    learned.calibrate(held["view"].tolist(), held["toxic"].to_numpy(float), held["weight"].to_numpy(float) / max(held["weight"].mean(), 1e-9))
    return learned


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Toxicity of each row of ``docs`` (doc_id, text; further columns are ignored).

    Returns doc_id, score (0 to 1) and restored, the text as it was scored. The
    character model counts all of ``docs``; the classifier learns from documents
    of ``labelled`` that ``labels`` (doc_id, toxic 0 or 1) covers, about
    ``most_labelled`` different texts at most. A NULL text counts as empty, and
    repeated rows get equal scores. Without labels of both kinds every score is
    the share of toxic labels (0.5 without any).
    """
    small_batches(docs.sparkSession)
    restore = Restorer(character_model(docs))
    learned = learn_toxicity(labelled, labels, restore, most_labelled)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                texts = [restore(x or "") for x in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "score": learned.score([features(x) for x in texts]), "restored": texts})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(judge, "doc_id long, score double, restored string")


def held_out() -> Column:
    """A third of the documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, docs.where(~held_out()), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
