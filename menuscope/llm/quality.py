"""Document quality by co-training a content and a metadata classifier.

One classifier sees how a text is written, the other only its source, language
tag and length. Both start from the labelled documents; in every round each
labels the unlabelled documents it is most sure of, and the other learns from
them too. Held-back labels then calibrate both views into one score, so a view
that says little weighs little.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.selection import drawn
from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table

MOST_LABELLED = 20_000
SOURCE_CELLS = 64
LANGUAGE_CELLS = 8
CONFIDENT = 0.95
CELLS = 1200
VIEW_NAMES = ("content", "metadata")
VIEWS = "doc_id long, content array<float>, metadata array<float>"
# Kinds of bytes: lower case, upper case, digits, blanks, line ends, sentence signs, other signs, other alphabets.
KINDS = np.full(256, 6)
for kind, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:'", b"", range(128, 256))):
    KINDS[list(members)] = kind


def content_view(text: str) -> list[float]:
    """How the whole text is written: shares of kinds of characters, word lengths and repetition."""
    data = text.encode("utf-8", "replace")
    words, lines = data.split(), data.splitlines()
    shares = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=8)[:8] / max(1, len(data))
    repeated = 1 - len(set(words)) / max(1, len(words))
    return [*shares, *np.sqrt(shares), len(data) / (len(words) + 1) / 10, repeated, repeated ** 2,
            1 - len(set(lines)) / max(1, len(lines)), np.log1p(len(words)) / 10]


def metadata_view(source: str | None, lang: str | None, length: int) -> list[float]:
    """Source and language tag as hashed cells, and the length."""
    cells = np.zeros(SOURCE_CELLS + LANGUAGE_CELLS)
    cells[zlib.crc32((source or "").encode()) % SOURCE_CELLS] = 1
    cells[SOURCE_CELLS + zlib.crc32((lang or "").encode()) % LANGUAGE_CELLS] = 1
    return [*cells, np.log1p(length) / 10, (np.log1p(length) / 10) ** 2]


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


class Logistic:
    """Logistic regression on standardised features and weighted rows, by Newton steps."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = self._prepare(x)
        self.weights = np.zeros(z.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            curve = z.T @ (z * (weight * p * (1 - p))[:, None]) + penalty * np.eye(z.shape[1])
            self.weights -= np.linalg.solve(curve, z.T @ (weight * (p - y)) + penalty * self.weights)

    def _prepare(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -10, 10)])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._prepare(x) @ self.weights, -30, 30)))


def surest(pool: DataFrame, models: list[Logistic], most: tuple[int, int]) -> pd.DataFrame:
    """The documents of ``pool`` each model is surest of, about ``most[label]`` per model and label.

    Returns view (place of the model), label, doc_id, content and metadata. All
    documents are scored; a histogram of the scores tells where to cut, so only
    the chosen ones reach the driver.
    """

    def rated(batch: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray]]:
        for view, model in enumerate(models):
            good = _logit(model.score(np.array(batch[VIEW_NAMES[view]].tolist())))
            for label, sure in enumerate((-good, good)):
                yield view, label, np.floor((sure - _logit(CONFIDENT)) * 100).astype(int)  # below 0: not sure enough

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 2, CELLS), np.int64)
        for batch in batches:
            for view, label, cell in rated(batch) if len(batch) else ():
                counts[view, label] += np.bincount(cell[cell >= 0], minlength=CELLS)
        view, label, cell = counts.nonzero()
        yield pd.DataFrame({"view": view, "label": label, "cell": cell, "documents": counts[view, label, cell]})

    counts = np.zeros((2, 2, CELLS), np.int64)
    for row in pool.mapInPandas(count, "view int, label int, cell int, documents long").groupBy("view", "label", "cell").agg(
            F.sum("documents").alias("documents")).collect():  # CELLS rows per view and label at most
        counts[row["view"], row["label"], row["cell"]] = row["documents"]
    above = counts[:, :, ::-1].cumsum(axis=2)[:, :, ::-1] - counts
    shares = np.clip((np.array(most)[None, :, None] - above) / np.maximum(counts, 1), 0, 1)  # taken of each cell

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].fillna(0).to_numpy(np.int64).astype(np.uint64)
            chance = (ids * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / float(1 << 53)
            for view, label, cell in rated(batch) if len(batch) else ():
                taken = batch[(cell >= 0) & (chance < shares[view, label, np.maximum(cell, 0)])]
                yield taken.assign(view=view, label=label)[["view", "label", "doc_id", *VIEW_NAMES]]

    return pool.mapInPandas(choose, "view int, label int, " + VIEWS).toPandas()


def co_train(views: list[np.ndarray], y: np.ndarray, weight: np.ndarray, pool: DataFrame, rounds: int = 4,
             per_round: int = 500) -> list[Logistic]:
    """A classifier per view; each round both add their surest pool documents to the other's examples."""
    extra: list[dict[int, tuple[int, list[float]]]] = [{}, {}]  # pseudo-label and features a view learns from, by id
    good = float(np.average(y, weights=weight))
    for turn in range(rounds + 1):
        models = []
        for view, added in zip(views, extra, strict=True):
            x = np.vstack([view, *(features for _, features in added.values())])
            models.append(Logistic(x, np.append(y, [label for label, _ in added.values()]), np.append(weight, np.ones(len(added)))))
        if turn == rounds:
            return models
        found = surest(pool, models, tuple(int(per_round * (turn + 1) * share) for share in (1 - good, good)))
        for row in found.sort_values(["view", "label", "doc_id"], ascending=[True, False, True]).itertuples():
            other = 1 - row.view
            extra[other][row.doc_id] = row.label, getattr(row, VIEW_NAMES[other])
    return models


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Probability that each document is good: content_score, metadata_score and both as quality_score.

    ``docs`` has doc_id, text, source and lang; ``labels`` doc_id and quality (0
    or 1). Training takes about ``most_labelled`` labelled documents, half of them
    of each label if there are enough, chosen by a hash of the id, each id once and
    weighted by how many it stands for; pseudo-labels are sought among all others.
    All documents are scored by their whole text. A NULL text counts as empty.
    Without labels of both kinds every score is the share of good labels (0.5
    without any).
    """

    def see(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [x or "" for x in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "content": [content_view(x) for x in texts],
                                "metadata": [metadata_view(s, k, len(x)) for s, k, x in zip(
                                    batch["source"], batch["lang"], texts, strict=True)]})

    seen = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").mapInPandas(see, VIEWS))
    judged = seen.join(labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")),
                       "doc_id", "left").select("doc_id", "quality", "content", "metadata")
    rated = judged.where("quality is not null")
    counts = {r["quality"]: r["documents"] for r in rated.groupBy("quality").agg(F.count_distinct("doc_id").alias("documents")).collect()}
    part = F.when(F.col("quality") == 1, most_labelled / 2 / max(1, counts.get(1, 0))).otherwise(
        most_labelled / 2 / max(1, counts.get(0, 0)))
    known = rated.where(drawn(part, F.lit(2), "doc_id")).dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()  # bounded by most_labelled
    y = known["quality"].to_numpy(float)
    weight = np.array([counts[k] / (y == k).sum() for k in y])
    weight /= weight.mean() if len(y) else 1
    share = float(np.average(y, weights=weight)) if len(y) else 0.5
    views = [np.array(known[v].tolist()) for v in VIEW_NAMES]
    held = np.arange(len(y)) % 4 == 3
    models = both = None
    if min((y[~held] == k).sum() for k in (0, 1)) and min((y[held] == k).sum() for k in (0, 1)):
        pool = cut_lineage(judged.where("quality is null").dropDuplicates(["doc_id"]).select("doc_id", *VIEW_NAMES))
        models = co_train([v[~held] for v in views], y[~held], weight[~held], pool)
        both = Logistic(np.column_stack([_logit(m.score(v[held])) for m, v in zip(models, views, strict=True)]), y[held], weight[held])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if models and len(batch):
                content, metadata = (m.score(np.array(batch[v].tolist())) for m, v in zip(
                    models, ("content", "metadata"), strict=True))
                quality = both.score(np.column_stack([_logit(content), _logit(metadata)]))
            else:
                content = metadata = quality = np.full(len(batch), share)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality_score": quality, "content_score": content,
                                "metadata_score": metadata})

    return seen.mapInPandas(judge, "doc_id long, quality_score double, content_score double, metadata_score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
