"""Packing tokenised documents into training sequences with few gaps.

Documents are cut to the sequence length, and pieces are fitted best by length:
pieces above a third of a sequence meet at most in pairs, matched greedily from
the longest down; the shorter ones then fill the smallest gap that holds them.

Only lengths matter for that, and there are no more of them than tokens in a
sequence. So the plan is made from a count per length, as runs of equal bins,
and the pieces find their places by their number among pieces of their length.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from menuscope.llm.batches import small_batches
from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"
# How the vocabulary's training split text: contractions, then letters, digits or
# signs with one blank before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The splitting pattern cannot backtrack over a million blanks. Python also counts \x1c to \x1f as blanks.
LONG_RUN = 100_000
BLANKS = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG_RUN},}}")


def byte_bpe(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file; its end-of-text mark has the id after the last rank."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of the whole text; long runs of blanks are split off as the pattern would, all but the last before a word."""
    ids, at = [], 0
    for run in BLANKS.finditer(text) if len(text) >= LONG_RUN else ():
        stop = run.end() - (run.end() < len(text))
        ids += tokenizer.encode(text[at:run.start()], allowed_special="all")
        ids += tokenizer._encode_single_piece(text[run.start():stop])
        at = stop
    return ids + tokenizer.encode(text[at:], allowed_special="all")


def cut_points(length: int, capacity: int) -> list[int]:
    """Starts of a document's pieces; only the first piece may be shorter than a sequence."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def tokenized_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY,
                     end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, with their ids.

    ``part`` and ``nth`` number the pieces of each length within a task.
    """
    small_batches(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seen = byte_bpe(ranks_path), TaskContext.get().partitionId(), Counter()
        names = [x.split()[0] for x in PIECES.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(*(x.to_pylist() for x in batch.slice(at, 500).columns), strict=True):
                    ids = array("I", token_ids(tokenizer, text or "")).tobytes() + end
                    starts = cut_points(len(ids) // 4, capacity)
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids) // 4], strict=True)):
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop], part,
                                     seen[stop - start]))
                        seen[stop - start] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs of equal bins.

    A run (length, first, last, bin, each, offset) puts pieces number ``first``
    to ``last`` of that length into bins from ``bin`` on, ``each`` to a bin, the
    first of them at ``offset``. The number of runs depends on the capacity, not
    on the number of pieces.
    """
    left, used, runs, bins = dict(counts), Counter(), [], 0
    gaps: list[int] = []
    open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(length: int, number: int, first_bin: int, each: int, offset: int) -> None:
        runs.append((length, used[length], used[length] + number - 1, first_bin, each, offset))
        used[length] += number
        left[length] -= number

    def keep(gap: int, first_bin: int, number: int) -> None:
        if gap and number:
            if not open_bins[gap]:
                insort(gaps, gap)
            open_bins[gap].append((first_bin, number))

    large = sorted(x for x in counts if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            fits = [x for x in large if x <= capacity - length and left[x] > (x == length)]
            other = max(fits, default=0)
            number = left[length] if not other else left[length] // 2 if other == length else min(left[length], left[other])
            if other == length:
                put(length, 2 * number, bins, 2, 0)
            else:
                put(length, number, bins, 1, 0)
                if other:
                    put(other, number, bins, 1, length)
            keep(capacity - length - other, bins, number)
            bins += number
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                number = -(-left[length] // (capacity // length))
                keep(capacity, bins, number)
                bins += number
                continue
            gap = gaps[at]
            first_bin, number = open_bins[gap].pop()
            if not open_bins[gap]:
                gaps.pop(at)
            each = min(gap // length, left[length])
            filled = min(number, left[length] // each)
            put(length, filled * each, first_bin, each, capacity - gap)
            keep(gap - each * length, first_bin, filled)
            keep(gap, first_bin + filled, number - filled)
    return runs


def pack(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document's tokens with their places in sequences of ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids (little-endian, 4 bytes each),
    sequence_id and offset. The end id closes each document, so an empty or NULL
    text is one token. Longer documents are cut; repeated rows are packed each.
    An empty table gives no rows.
    """
    pieces = cut_lineage(tokenized_pieces(docs, ranks_path, capacity, end_id))
    per_part = cut_lineage(pieces.groupBy("part", "length").count())
    counts = per_part.groupBy("length").agg(F.sum("count").alias("count")).collect()  # one row per length
    runs = plan_bins({r["length"]: r["count"] for r in counts}, capacity)
    places = docs.sparkSession.createDataFrame(
        runs, "length int, first long, last long, bin long, each int, place int")
    earlier = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    numbers = per_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    numbered = pieces.join(numbers, ["part", "length"]).withColumn("number", F.col("earlier") + F.col("nth"))
    inside = F.col("number") - F.col("first")
    return (numbered.join(F.broadcast(places), "length").where("number between first and last")
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids",
                    (F.col("bin") + F.floor(inside / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + inside % F.col("each") * F.col("length")).cast("long").alias("offset")))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    packed = pack(read_table(spark, data_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
