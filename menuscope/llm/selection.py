"""Picking documents: by id, without a shuffle of all texts, or by chance.

A list of ids can grow with the corpus, so it is not broadcast. A bitmap of their
hashes has a fixed size, and it lets most other documents pass by before the
exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_ROWS = 1 << 20


def drawn(share: Column | float, *keys: Column | str) -> Column:
    """True for about that share of all keys, and always for the same ones."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52) < share


def possibly_in(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose key may be among ``keys`` (its one column, which ``rows`` has too).

    With ``how`` "left_anti", those whose key is surely not among them. ``rows``
    are not shuffled: a bitmap of 2^26 hashed keys is broadcast, as at most
    BITMAP_ROWS rows of 64 bits.
    """
    key = keys.columns[0]
    hashed = F.xxhash64(F.col(key))
    place, bit = F.pmod(hashed, F.lit(BITMAP_ROWS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = keys.groupBy(place.alias("place")).agg(F.bit_or(one).alias("bits"))
    return rows.join(F.broadcast(bitmap), (place == bitmap["place"]) & (F.getbit(bitmap["bits"], bit) == 1), how)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids`` (one column, doc_id)."""
    return possibly_in(docs, ids).join(ids, "doc_id", "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``ids``; those without an id stay."""
    rest = possibly_in(docs, ids).join(ids, "doc_id", "left_anti")
    return possibly_in(docs, ids, "left_anti").unionByName(rest)
