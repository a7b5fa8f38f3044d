"""The prefix trie of conversations: which of them start alike, and what sharing that saves.

Conversations are read in shards of neighbouring ids. A shard is indexed
vertically: for each position and turn, a bitmap of the conversations that have
this turn there. Depth first, the bitmap of a node and the postings of the next
position give its children. So each shard finds its part of the trie, and equal
nodes of all shards are then added up; a prefix that most conversations share
costs one row per shard.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from menuscope.session import cut_lineage
from menuscope.sources.tables import read_table

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 200_000
FAMILY = 5
LONGEST_OPENING = 9
TURNS = "conv_id long, position int, turn binary, bytes long"
NODES = ("shard long, at long, until long, path binary, parent binary, depth long, conv_id long, n_convs long, bytes long, "
         "ends string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their position from 1, a digest of role and text, and the text's bytes.

    They are ordered by turn (NULL first), equal ones by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), digest.alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"))
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "start", "digest")
    return turns.select("conv_id", F.row_number().over(order).alias("position"), F.col("digest").alias("turn"), "bytes")


def opening_length(conv_id: Column) -> Column:
    """How many turns a conversation takes over from the first of its family, 0 to 8 by its id."""
    return F.crc32(conv_id.cast("string").cast("binary")) % LONGEST_OPENING


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Conversations that begin with turns of the first of their family.

    Each family of ``FAMILY`` neighbouring ids shares the turns of its first
    conversation: the others replace as many of their own first turns by these as
    ``opening_length`` says. Position 0 marks each conversation that exists.
    """
    conv_id, position = F.col("conv_id"), F.col("position")

    def row(owner: Column, place: Column, condition: Column) -> Column:
        return F.when(condition, F.struct(owner.alias("conv_id"), place.alias("position"), "turn", "bytes"))

    leads = F.pmod(conv_id, F.lit(FAMILY)) == 0
    members = [F.try_add(conv_id, F.lit(k).cast("long")) for k in range(FAMILY)]
    rows = [row(conv_id, F.lit(0), position == 1), row(conv_id, position, position > opening_length(conv_id)),
            *(row(m, position, leads & (position <= opening_length(m))) for m in members)]
    return turns.select(F.explode(F.array_compact(F.array(*rows))).alias("r")).select("r.*")


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list[tuple[bytes, int]]]]:
    """Id and turns of each conversation, from rows ordered by id and position; those without a mark are left out."""
    last, exists, turns = None, False, []
    for batch in batches:
        for conv_id, position, turn, size in zip(*(batch[c].tolist() for c in ("conv_id", "position", "turn", "bytes")), strict=True):
            if conv_id != last:
                if exists:
                    yield last, turns
                last, exists, turns = conv_id, False, []
            if position:
                turns.append((turn, size))
            else:
                exists = True
    if exists:
        yield last, turns


def members(bits: int) -> np.ndarray:
    """Places of the set bits."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes(-(-bits.bit_length() // 8), "little"), np.uint8), bitorder="little"))


def shard_trie(ids: list[int], conversations: list[list[tuple[bytes, int]]]) -> pd.DataFrame:
    """Nodes of the trie of one shard, depth first; ``until`` is the place after a node's subtree."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    of_length: dict[int, int] = defaultdict(int)
    for k, turns in enumerate(conversations):
        of_length[len(turns)] |= 1 << k
        for position, (turn, _) in enumerate(turns):
            postings[position, turn] |= 1 << k
    nodes, above = [], []
    stack = [((1 << len(ids)) - 1, 0, b"", None, 0, -1)]
    while stack:
        bits, depth, path, parent, size, parent_at = stack.pop()
        at, ended = len(nodes), bits & of_length.get(depth, 0)
        above.append(parent_at)
        lowest = (bits & -bits).bit_length() - 1
        ends = ",".join(str(ids[k]) for k in members(ended)) if ended else None
        nodes.append((path, parent, depth, ids[lowest], bits.bit_count(), size, ends))
        rest = bits ^ ended
        while rest:
            turn, turn_size = conversations[(rest & -rest).bit_length() - 1][depth]
            child = bits & postings[depth, turn]
            rest &= ~child
            stack.append((child, depth + 1, hashlib.blake2b(path + turn, digest_size=16).digest(), path, turn_size, at))
    sizes = [1] * len(nodes)
    for at in range(len(nodes) - 1, 0, -1):
        sizes[above[at]] += sizes[at]
    found = pd.DataFrame(nodes, columns=["path", "parent", "depth", "conv_id", "n_convs", "bytes", "ends"])
    found.insert(0, "shard", ids[0])
    found.insert(1, "at", np.arange(len(nodes)))
    found.insert(2, "until", found["at"] + sizes)
    return found


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, held, turns = [], [], 0
    for conv_id, conversation in _conversations(batches):
        if ids and (len(ids) == SHARD_CONVERSATIONS or turns + len(conversation) > SHARD_TURNS):
            yield shard_trie(ids, held)
            ids, held, turns = [], [], 0
        ids.append(conv_id)
        held.append(conversation)
        turns += len(conversation)
    if ids:
        yield shard_trie(ids, held)


def _subtree_sums(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("at")
    sums = {}
    for column in ("n_leaves", "saved_tokens"):
        upto = np.append(0, shard[column].to_numpy(np.int64).cumsum())
        sums[column] = upto[shard["until"]] - upto[shard["at"]]
    return pd.DataFrame({"path": shard["path"], **sums})


def _end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's list of ends; its parts follow each other and are never held together."""
    last, digest = None, None
    for batch in batches:
        done = []
        for path, ends in zip(batch["path"], batch["ends"], strict=True):
            if path == last:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                done.append((last, digest.hexdigest()))
            last, digest = path, hashlib.sha256(ends.encode())
        yield pd.DataFrame(done, columns=["path", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(last, digest.hexdigest())], columns=["path", "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, position, turn, bytes; position 0 marks each one).

    Returns a row per distinct sequence of first turns, the empty one included:
    conv_id (smallest member), depth, parent_conv_id (that of the node above;
    NULL for the root), n_convs (conversations that start with it), n_children,
    n_leaves (nodes without children in its subtree), saved_tokens (bytes of
    text that need not be stored or computed again below it) and ends_sha256
    (digest of the ids of conversations that end here, comma-joined). Without
    conversations there are no rows. One conversation is held by one task.
    """
    ordered = cut_lineage(turns).repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position")
    parts = cut_lineage(ordered.mapInPandas(_shards, NODES))
    merged = cut_lineage(parts.groupBy("path").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.first("bytes").alias("bytes"), F.min(F.struct("conv_id", "shard", "at")).alias("first")))
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(merged.join(children, "path", "left").select(
        "path", "parent", "depth", "n_convs", "bytes", "first.*", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children")))
    # Each node counts once, in the shard of its smallest member; that shard knows all nodes above it.
    own = nodes.select("shard", "at", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    placed = parts.select("shard", "at", "until", "path").join(own, ["shard", "at"], "left").fillna(0, ["n_leaves", "saved_tokens"])
    sums = placed.groupBy("shard").applyInPandas(_subtree_sums, "path binary, n_leaves long, saved_tokens long").groupBy("path").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = parts.where("ends is not null").select("path", "shard", "ends").repartition("path").sortWithinPartitions(
        "path", "shard").mapInPandas(_end_digests, "path binary, ends_sha256 string")
    above = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "path").join(ends, "path", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of conversations whose families share their openings."""
    return prefix_trie(with_shared_openings(numbered_turns(read_table(spark, data_dir, "conversations"))))
