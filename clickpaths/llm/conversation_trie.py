"""The prefix tree of conversations: what they share from their first turn on.

A node stands for a distinct sequence of first turns. It tells how many
conversations begin that way and how many tokens a model saves by computing that
beginning once.

Conversations are dealt into shards by id. A shard holds, for each position and
turn, the set of its conversations that have that turn there, as a bitmap. The
children of a node are the intersections of its bitmap with such sets, found depth
first. A beginning shared by very many conversations is one small row for each
shard, and Spark adds those rows up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.llm.frames import FLUSH_ROWS, arrow_schema, written

# Ids that differ only below this number share a shard, so a bitmap has at most so many bits.
SHARD_IDS = 512
KEY_BYTES = 16
ROOT = bytes(KEY_BYTES)
WORD = r"[^\x20\x09-\x0D]+"
# Parents with at least so many children are joined by broadcast: there is at most one for so many nodes.
WIDE = 100_000

PIECES = ("key binary, ancestors array<binary>, depth bigint, conv_id bigint, n_convs bigint, words bigint, "
          "shard bigint, ends array<bigint>")


def bits(bitmap: int) -> Iterator[int]:
    """The numbers of the bits that are set, ascending."""
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The tree of one shard, depth first: (key, ancestors, depth, smallest id,
    conversations, words of the last turn, ids that end here) for each node.

    Takes (id, [(turn's digest, its words), ...]) by ascending id. `ancestors` are
    the keys of the nodes 1, 2, 4, ... levels above."""
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for bit, (_, turns) in enumerate(conversations):
        for place in enumerate(turn for turn, _ in turns):
            postings[place] = postings.get(place, 0) | 1 << bit
        ending[len(turns)] = ending.get(len(turns), 0) | 1 << bit
    path: list[bytes] = []
    waiting = [(0, ROOT, 0, (1 << len(conversations)) - 1)]
    while waiting:
        depth, turn, words, members = waiting.pop()
        key = hashlib.sha256(path[depth - 1] + turn).digest()[:KEY_BYTES] if depth else ROOT
        path[depth:] = [key]
        ends = members & ending.get(depth, 0)
        yield (key, [path[depth - (1 << k)] for k in range(depth.bit_length())], depth, conversations[next(bits(members))][0],
               members.bit_count(), words, [conversations[bit][0] for bit in bits(ends)])
        rest = members ^ ends
        while rest:
            turn, words = conversations[next(bits(rest))][1][depth]
            child = members & postings[depth, turn]
            waiting.append((depth + 1, turn, words, child))
            rest &= ~child


def shard_trees(turns: DataFrame) -> DataFrame:
    """The nodes of every shard's tree. `turns` has conv_id, turn, digest and words;
    a row with a null digest only says that the conversation exists."""
    schema = arrow_schema(PIECES)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for shard, members in groupby(rows(batches), lambda row: row[0]):
            conversations = [(conv_id, [(digest, words) for *_, digest, words in own if digest is not None])
                             for conv_id, own in groupby(members, lambda row: row[1])]
            for *node, ends in shard_nodes(conversations):
                found.append((*node, shard, ends))
                if len(found) == FLUSH_ROWS:
                    yield as_batch(found)
                    found = []
        if found:
            yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema)

    order = [F.col("shard"), F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    return (turns.select(F.floor(F.col("conv_id") / SHARD_IDS).alias("shard"), "conv_id", "turn", "digest", "words")
            .repartition("shard").sortWithinPartitions(*order).select("shard", "conv_id", "digest", "words").mapInArrow(grow, PIECES))


def end_digests(pieces: DataFrame) -> DataFrame:
    """`key` and `ends_sha256` of the nodes where conversations end: the digest of
    their ids, ascending and comma-joined. A list is read piece by piece and never
    put together, however many conversations end at a node."""
    schema = "key binary, ends_sha256 string"
    out = arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for next_key, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if next_key == key:
                    state.update(b",")
                else:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = next_key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*done, strict=True)], schema=out)
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], schema=out)

    lists = pieces.where(F.size("ends") > 0).select("key", "shard", F.array_join("ends", ",").alias("ids"))
    return lists.repartition("key").sortWithinPartitions("key", "shard").select("key", "ids").mapInArrow(digest, schema)


def subtree_sums(nodes: DataFrame, columns: list[str], deepest: int) -> DataFrame:
    """`nodes` with each of `columns` summed over the node and all below it.

    After k rounds a sum covers 2**k levels. Each round adds what the nodes 2**k
    levels below have summed up so far, so the rounds grow with the logarithm of the
    depth."""
    for k in range(deepest.bit_length()):
        below = nodes.where(F.size("ancestors") > k).groupBy(F.element_at("ancestors", k + 1).alias("key")).agg(
            *(F.sum(name).alias(f"below_{name}") for name in columns))
        nodes = written(nodes.join(below, "key", "left").select(
            "key", "ancestors", *((F.col(name) + F.coalesce(f"below_{name}", F.lit(0))).alias(name) for name in columns)), "sums")
    return nodes


def with_parent_ids(nodes: DataFrame) -> DataFrame:
    """Adds `parent_conv_id`, the smallest conversation of the node above. A node above
    that has one conversation has the same one. Children of very common beginnings
    stay where they are: the list of those beginnings is small and goes to them."""
    above = F.element_at("ancestors", 1)
    shared = nodes.where("n_convs > 1").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = shared.where(F.col("n_children") >= WIDE).drop("n_children")
    narrow = shared.where(F.col("n_children") < WIDE).drop("n_children")
    below = nodes.where("depth > 0").withColumn("parent", above)
    other = below.join(F.broadcast(wide), "parent", "left_anti").join(narrow, "parent", "left")
    return (below.join(F.broadcast(wide), "parent").unionByName(other)
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))
            .unionByName(nodes.where("depth = 0"), allowMissingColumns=True))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included: `conv_id`
    (the smallest conversation that begins so), `depth`, `parent_conv_id`, `n_convs`,
    `n_children`, `n_leaves` (childless nodes from here down), `saved_tokens` (words
    that need no second computation, from here down) and `ends_sha256` (the digest of
    the ids of the conversations that have just these turns).

    `turns` has conv_id, turn, role and text. Turns are ordered by `turn`, null first,
    and equal numbers by a digest of role and text. A null role or text reads as empty.
    Repeated rows are turns of their own. Rows without a conv_id are left out.
    `conversations` (conv_id) names conversations that may have no turns. Without any
    conversation the result is empty. A conversation's turns are handled in one task as
    digests, so long texts never get there. Other columns are not read."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * KEY_BYTES))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    pieces = written(shard_trees(known), "shard-trees")

    merged = written(pieces.groupBy("key").agg(
        F.first("ancestors").alias("ancestors"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.first("words").alias("words")), "tree-nodes")
    children = merged.where("depth > 0").groupBy(F.element_at("ancestors", 1).alias("key")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_alone"))
    nodes = written(merged.join(children, "key", "left").fillna(0, ["n_children", "n_alone"]), "tree-nodes")

    # Below a node with one conversation there is one leaf and nothing to save, so only shared nodes are summed up.
    shared = nodes.where("n_convs > 1")
    deepest = shared.agg(F.max("depth")).first()[0] or 0
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_alone"))
    sums = subtree_sums(shared.select("key", "ancestors", leaves.cast("bigint").alias("n_leaves"),
                                      ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
                        ["n_leaves", "saved_tokens"], deepest).drop("ancestors")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    return with_parent_ids(nodes).join(sums, "key", "left").join(end_digests(pieces), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", one).alias("n_leaves"),
        F.coalesce("saved_tokens", none).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
