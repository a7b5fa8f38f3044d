"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter trigrams (hashed, weighted by TF-IDF,
scaled to length 1). Each language has a few centroids, found by clustering a
bounded sample of its labelled documents; a text gets the language of the
centroid with the highest cosine, and is rejected if even that one is far
further away than the language's own documents are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.batches import small_batches
from menuscope.llm.selection import drawn
from menuscope.sources.tables import read_table

GRAMS = 4096
CENTROIDS = 4
PER_LANGUAGE = 800
BLOCK = 1024
SIZE_CLASSES = 18
WRONG_TAGS = 0.02
LEAST_TEXTS = 10
LENGTH_TEXTS = 50
UNDETERMINED = "und"
# Letters keep their (lower-case) byte, bytes of other alphabets too; the rest separates words.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)
CHUNK = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """Number of each hashed trigram in the whole text."""
    counts = np.zeros(GRAMS)
    data = b" " + text.encode("utf-8", "replace") + b" "
    for at in range(0, len(data) - 2, CHUNK):
        a = LETTERS[np.frombuffer(data, np.uint8, min(CHUNK + 2, len(data) - at), at)]
        codes = a[:-2] * np.uint32(0x9E3779B1) + a[1:-1] * np.uint32(0x85EBCA77) + a[2:] * np.uint32(0xC2B2AE3D)
        counts += np.bincount((codes ^ codes >> 15) % GRAMS, minlength=GRAMS)
    return counts


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def size_class(text: str) -> int:
    """Number of binary digits of the length: short texts lie further from every centroid."""
    return min(len(text).bit_length(), SIZE_CLASSES - 1)


def unit_vectors(texts: Iterator[str], idf: np.ndarray) -> np.ndarray:
    vectors = np.array([np.log1p(gram_counts(x)) * idf for x in texts]).reshape(-1, GRAMS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def few(number: int) -> int:
    """How many of ``number`` texts may carry a wrong language tag without being believed."""
    return math.ceil(WRONG_TAGS * number)


def cluster(vectors: np.ndarray, number: int, steps: int = 8) -> np.ndarray:
    """Unit centroids of the vectors by cosine, one per ``LEAST_TEXTS`` vectors at most.

    The starts are far from each other, but the few furthest vectors are passed
    over, and centroids that only few vectors belong to are left out: these may
    be texts of another language.
    """
    centroids = vectors[[(vectors @ vectors.sum(axis=0)).argmax()]]
    while len(centroids) < min(number, len(vectors) // LEAST_TEXTS):
        far = (vectors @ centroids.T).max(axis=1).argsort(kind="stable")
        centroids = np.vstack([centroids, vectors[far[few(len(vectors))]]])
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    members = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[members > min(few(len(vectors)), members.max() - 1)]


def low_cosines(cosines: np.ndarray, sizes: np.ndarray) -> list[float]:
    """For each size class, a cosine that all but few texts of about that length reach.

    A class with less than ``LENGTH_TEXTS`` texts is judged with the next longer
    ones, or the longest there are. Nothing is known of lengths that only few
    texts are as short as, so the value is 0 there.
    """
    order = np.argsort(sizes, kind="stable")
    cosines, sizes = cosines[order], sizes[order]
    lowest = []
    for size in range(SIZE_CLASSES):
        start = max(0, min(np.searchsorted(sizes, size), len(sizes) - LENGTH_TEXTS))
        near = np.sort(cosines[start:max(start + LENGTH_TEXTS, np.searchsorted(sizes, size, "right"))])
        known = size >= sizes[min(few(len(sizes)), len(sizes) - 1)]
        lowest.append(float(near[min(few(len(near)), len(near) - 1)]) if known else 0.0)
    return lowest


class Languages(NamedTuple):
    """What was learned: trigram weights, and centroids with their language and its low cosines by length.

    Centroids are kept in half precision, 8 KB each, so that those of several thousand languages fit in memory.
    """

    idf: np.ndarray
    names: list[str]
    centroids: np.ndarray
    lowest: np.ndarray


def closest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the centroid nearest to each vector, and the cosine to it; -1 and 0 without centroids."""
    places, cosines = np.full(len(vectors), -1), np.zeros(len(vectors), np.float32)
    for at in range(0, len(centroids), BLOCK):
        found = vectors.astype(np.float32) @ centroids[at:at + BLOCK].astype(np.float32).T
        best = found.max(axis=1)
        nearer = (places < 0) | (best > cosines)
        places[nearer], cosines[nearer] = at + found.argmax(axis=1)[nearer], best[nearer]
    return places, cosines


def learn_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS) -> Languages:
    """Learn from the text and lang of ``labelled``.

    Trigram frequencies count every document; centroids are clustered from about
    ``per_language`` different texts of each language, chosen by a hash.
    """
    small_batches(labelled.sparkSession)
    known = labelled.where("text is not null and lang is not null").select("text", "lang")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(GRAMS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += gram_counts(text) > 0
            total += len(batch)
        yield pd.DataFrame({"gram": np.arange(-1, GRAMS), "documents": np.append(total, seen)})

    found = known.select("text").mapInPandas(frequencies, "gram int, documents long").groupBy("gram").agg(
        F.sum("documents").alias("documents")).collect()  # one row per trigram cell
    counts = {r["gram"]: r["documents"] for r in found}
    idf = np.log((counts.get(-1, 0) + 1) / (np.array([counts.get(g, 0) for g in range(GRAMS)]) + 1)) + 1

    def centres(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        texts = [x for x in sample["text"].sort_values() if has_letter(x)]
        if not texts:
            return pd.DataFrame({"lang": [], "centroid": [], "lowest": []})
        vectors = unit_vectors(texts, idf)
        middle = cluster(vectors, centroids)
        lowest = low_cosines((vectors @ middle.T).max(axis=1), np.array([size_class(x) for x in texts]))
        return pd.DataFrame({"lang": key[0], "centroid": [c.tobytes() for c in middle.astype(np.float16)], "lowest": [lowest] * len(middle)})

    # The share is one of different texts with letters: copies are drawn together and count once.
    lettered = known.where(F.col("text").rlike(r"\p{L}"))
    sizes = lettered.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))  # one row per language
    sample = lettered.join(F.broadcast(sizes), "lang").where(drawn(per_language / F.col("texts"), "text")).select("lang", "text").distinct()
    rows = sorted(sample.groupBy("lang").applyInPandas(centres, "lang string, centroid binary, lowest array<double>").collect())
    return Languages(idf, [r["lang"] for r in rows],
                     np.array([np.frombuffer(r["centroid"], np.float16) for r in rows], np.float16).reshape(-1, GRAMS),
                     np.array([r["lowest"] for r in rows]).reshape(-1, SIZE_CLASSES))


def identify(text: Column, languages: Languages, tolerance: float = 0.4) -> Column:
    """Struct of lang_pred, score and rejected for each text.

    ``score`` is the cosine to the nearest centroid. A text is rejected if that
    is below ``tolerance`` times the cosine that nearly all of that language's own
    sample reaches among texts of about that length, or if it is NULL or has no
    letters (then lang_pred is ``und``, score 0).
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        names, scores, rejected = [], [], []
        for at in range(0, len(texts), 256):
            part = texts.iloc[at:at + 256].tolist()
            places, cosines = closest(unit_vectors((x or "" for x in part), languages.idf), languages.centroids)
            for x, place, cosine in zip(part, places, cosines, strict=True):
                best = int(place) if has_letter(x) else -1
                names.append(UNDETERMINED if best < 0 else languages.names[best])
                scores.append(0.0 if best < 0 else min(1.0, max(0.0, float(cosine))))
                rejected.append(best < 0 or bool(cosine < tolerance * languages.lowest[best, size_class(x)]))
        return pd.DataFrame({"lang_pred": names, "score": scores, "rejected": rejected})

    return nearest(text)


def held_out() -> Column:
    """A quarter of the documents, by id, never taken for learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    languages = learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), languages).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.rejected")
