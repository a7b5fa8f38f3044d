"""Fill-in-the-middle examples: a document's prefix and suffix first, its middle last.

The cuts are given in code points, but text is stored in bytes, and counting
again in every copy of a passage is wasted work. So a rolling hash cuts texts
into chunks at places that depend on the content alone. A passage that many
documents share gives the same chunks in each, and how many code points a chunk
has, and where they start, is kept per content: a chunk is looked up by all its
bytes. The sums of these counts tell which chunk a cut falls into.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menuscope.llm.batches import small_batches
from menuscope.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
# Chunks have 1,024 bytes on average, at least LEAST and at most MOST.
CUT_BITS = 0x3FF << 20
LEAST, MOST = 256, 4096
REMEMBERED = 8192
BLOCK = 1 << 20
WINDOW = 16
BATCH_BYTES = 16 << 20
# A random number per byte for the rolling hash.
GEAR = np.frombuffer(b"".join(hashlib.sha256(bytes([b])).digest()[:4] for b in range(256)), np.uint32)
EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


def cut_places(data: bytes) -> list[int]:
    """Ends of chunks that the rolling hash of the last ``WINDOW`` bytes proposes."""
    places: list[int] = []
    for at in range(0, len(data), BLOCK):
        start = max(0, at - WINDOW + 1)
        rolled = GEAR[np.frombuffer(data, np.uint8, min(at + BLOCK, len(data)) - start, start)]
        for step in (1, 2, 4, 8):  # doubles the window each time
            older = np.zeros_like(rolled)
            older[step:] = rolled[:-step] << np.uint32(step)
            rolled = rolled + older
        found = np.flatnonzero(rolled & np.uint32(CUT_BITS) == 0) + start + 1
        places += found[found > at].tolist()
    return places


def chunks(data: bytes) -> Iterator[bytes]:
    """The text in chunks of ``LEAST`` to ``MOST`` bytes (the last may be shorter)."""
    start = 0
    for place in [*cut_places(data), len(data)]:
        while place - start > MOST:
            yield data[start:start + MOST]
            start += MOST
        if place - start >= LEAST or place == len(data) > start:
            yield data[start:place]
            start = place


def character_starts(chunk: bytes) -> tuple[int, np.ndarray | None]:
    """Number of code points that start in the chunk, and where; no places if each is one byte."""
    if chunk.isascii():
        return len(chunk), None
    starts = np.flatnonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)
    return len(starts), starts.astype(np.uint16)


def measure(data: bytes, summary: Callable[[bytes], tuple[int, np.ndarray | None]]) -> tuple[int, Callable[[int], int]]:
    """Number of code points in the text, and a function from a place in code points to one in bytes."""
    parts = list(chunks(data))
    found = [summary(part) for part in parts]
    chars = [0, *accumulate(count for count, _ in found)]
    sizes = [0, *accumulate(map(len, parts))]

    def place(at: int) -> int:
        if at == chars[-1]:
            return len(data)
        k = bisect_right(chars, at) - 1
        starts = found[k][1]
        return sizes[k] + (at - chars[k] if starts is None else int(starts[at - chars[k]]))

    return chars[-1], place


def chances(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One training example per row of ``docs`` (doc_id, text; further columns are ignored).

    Returns doc_id, n (code points of the text), form, prefix_chars and
    middle_chars (NULL if plain) and output (UTF-8). The form is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix first) or ``plain``: the text as it is, for
    ``PLAIN_PERCENT`` of all documents, empty ones, and those that contain a mark.
    Cuts and form depend on the id alone, so rows that repeat an id are cut at the
    same shares. A NULL text counts as empty, a NULL id as an empty one.
    """
    small_batches(docs.sparkSession)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def example(doc_id: int | None, data: bytes, summary: Callable) -> tuple:
        n, place = measure(data, summary)
        first, second, plain, order = chances(doc_id, seed)
        if not data or plain % 100 >= 100 - PLAIN_PERCENT or any(m in data for m in marks):
            return doc_id, n, "plain", None, None, data
        start, stop = sorted((first % (n + 1), second % (n + 1)))
        prefix, middle, suffix = data[:place(start)], data[place(start):place(stop)], data[place(stop):]
        p, s, m = marks
        if order % 100 < SUFFIX_FIRST_PERCENT:
            return doc_id, n, "spm", start, stop - start, b"".join((s, suffix, p, prefix, m, middle))
        return doc_id, n, "psm", start, stop - start, b"".join((p, prefix, s, suffix, m, middle))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = lru_cache(REMEMBERED)(character_starts)
        names = [x.split()[0] for x in EXAMPLES.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                rows.append(example(doc_id.as_py(), text.as_py() or b"", summary))
                size += len(rows[-1][-1])
                if size >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(transform, EXAMPLES)


def restored(output: Column, form: Column) -> Column:
    """The document's text, rebuilt from an example and its form."""
    body = F.substr(output, F.lit(1 + len(PREFIX)))  # both forms start with a mark of equal length
    inner = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    first = F.substring_index(body, SUFFIX, 1)
    first = F.when(form == "psm", first).otherwise(F.substring_index(body, PREFIX, 1))
    rest = F.substr(body, F.char_length(first) + F.char_length(inner) + 1)
    second = F.substring_index(rest, MIDDLE, 1)
    middle = F.substr(rest, F.char_length(second) + len(MIDDLE) + 1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(
        F.concat(second, middle, first))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was cut, and digests of its example and of the text rebuilt from that."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    output = F.col("output").cast("string")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(output, F.col("form")), 256).alias("restored_sha256"))
