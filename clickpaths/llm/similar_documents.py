"""Near-duplicate documents by an exact n-gram Jaccard join.

A document is the set of its word n-grams, ordered from rare to frequent. Two sets
that are similar enough must share an n-gram among the first quarter of either. So a
document whose first quarter occurs nowhere else is done; that is most of them. The
prefixes of the others are joined. Length and position rule out much of what meets
there. The documents that may be linked, directly or through others, are then
compared. Those with too few n-grams in common with all others are ruled out first,
then pairs with too few of the most common n-grams. A pair already connected is not
compared.
Where these documents are too many for one task, they are split into blocks, each
pair of blocks is compared in a task of its own, and the links found are connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.llm.components import connected_components
from clickpaths.llm.frames import arrow_schema, written
from clickpaths.llm.words import NOT_SPACE, U64, mix, slices, split_words, string_bytes

SHINGLE_WORDS = 5
# Two documents are linked when 100 * shared n-grams >= 75 * n-grams in either.
PERCENT = 75
SKETCH_BITS = 18
SKETCH_PARTS = 16
POSTINGS_PER_BUCKET = 1_000_000
# N-grams and documents that a task looks through at a time, and the owner of an n-gram found twice there.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 2_000_000, 60_000
SEVERAL = 0xFFFF
COMMON_BITS = 1024
# Packed sets of this many bytes make a block of a large group; a task compares two.
GROUP_BYTES = 32_000_000

_random = np.random.default_rng(5)
PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * U64(2) + U64(1)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct `size`-word n-grams of each text as 64-bit codes. A text of
    fewer words is one n-gram; one without words has none."""
    words = split_words(*string_bytes(column), NOT_SPACE)
    codes = words.codes
    rolled = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for place in range(size):
        rolled += codes[place:place + len(rolled)] * PLACES[place]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        else:
            whole = (codes[start:end] * PLACES[size:size + end - start]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole[:end - start]))
    return sets


def least_shared(a, b, percent: int):
    """The fewest n-grams that sets of `a` and `b` n-grams share if they are linked."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(n, percent: int):
    """How many of a set's rarest n-grams are sure to meet those of a linked set."""
    return n - -(-percent * n // 100) + 1


def deal(columns: list[np.ndarray], codes: np.ndarray, n_buckets: int) -> tuple[pa.Array, list[pa.Array]]:
    """Deals the entries of some columns into buckets by their codes: the buckets
    that have any, and for each column their packed entries."""
    bucket = (mix(codes) % U64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    ends = [*edges[1:].tolist(), len(order)]
    packed = [pa.array([c[order[a:b]].tobytes() for a, b in zip(edges.tolist(), ends, strict=True)], pa.binary()) for c in columns]
    return pa.array(bucket[order[edges]]), packed


def count_shared(docs: DataFrame, size: int, n_buckets: int) -> DataFrame:
    """`doc_id` and `shared`: how many n-grams of a document occur in others too, or
    slightly more, since n-grams are told apart by 32 bits in each bucket.

    What a task finds twice in its own block of documents it counts at once and
    passes on once, so no n-gram is gathered more than once per block."""
    schema = "bucket bigint, block bigint, docs binary, counts binary, codes binary, owners binary"
    out = arrow_schema(schema)

    def look(ids: list[int], sets: list[np.ndarray], block: int) -> pa.RecordBatch:
        codes = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets])
        order = np.argsort(codes)
        codes, owners = codes[order], owners[order]
        first = np.append(True, codes[1:] != codes[:-1])[:len(codes)]
        several = ~first
        several[:-1] |= ~first[1:]
        counts = np.bincount(owners[several], minlength=len(sets)).astype(np.uint32)
        owners[several] = SEVERAL
        buckets, packed = deal([(codes[first] >> U64(32)).astype(np.uint32), owners[first]], codes[first], n_buckets)
        n = len(buckets)
        own = [[block % n_buckets], [block], [np.array(ids, np.int64).tobytes()], [counts.tobytes()], [None], [None]]
        rest = [buckets, [block] * n, [None] * n, [None] * n, *packed]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(a, f.type), b if isinstance(b, pa.Array) else pa.array(b, f.type)])
             for a, b, f in zip(own, rest, out, strict=True)], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets, total = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for part in slices(batch, 1):
                for doc, own in zip(part.column(0).to_pylist(), shingle_sets(part.column(1), size), strict=True):
                    if doc is not None and len(own):
                        ids.append(doc)
                        sets.append(own)
                        total += len(own)
                    if total > BLOCK_SHINGLES or len(ids) == BLOCK_DOCUMENTS:
                        yield look(ids, sets, block)
                        block, ids, sets, total = block + 1, [], [], 0
        if ids:
            yield look(ids, sets, block)

    def match(bucket: pd.DataFrame) -> pd.DataFrame:
        own, posted = bucket[bucket["docs"].notna()], bucket[bucket["docs"].isna()]
        found = pd.DataFrame({"block": posted["block"], "docs": None, "counts": None})
        if len(posted):
            codes = np.frombuffer(b"".join(posted["codes"]), np.uint32)
            owners = np.frombuffer(b"".join(posted["owners"]), np.uint16)
            row = np.repeat(np.arange(len(posted)), posted["owners"].str.len().to_numpy() // 2)
            order = np.argsort(codes)
            again = np.append(False, codes[order[1:]] == codes[order[:-1]])
            again[:-1] |= again[1:]
            # One that was found several times in its block is in two documents already.
            several = np.zeros(len(codes), bool)
            several[order[again]] = True
            several &= owners != SEVERAL
            pairs, counts = np.unique(row[several] << 16 | owners[several], return_counts=True)
            edges = np.searchsorted(pairs >> 16, np.arange(len(posted) + 1))
            packed = np.stack([pairs & 0xFFFF, counts], 1).astype(np.uint32)
            found["counts"] = [packed[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
        return pd.concat([own[["block", "docs", "counts"]], found])

    def total(block: pd.DataFrame) -> pd.DataFrame:
        own = block[block["docs"].notna()].iloc[0]
        shared = np.frombuffer(own["counts"], np.uint32).astype(np.int64)
        for packed in block.loc[block["docs"].isna(), "counts"]:
            owner, count = np.frombuffer(packed, np.uint32).reshape(-1, 2).T
            shared[owner] += count
        return pd.DataFrame({"doc_id": np.frombuffer(own["docs"], np.int64), "shared": shared})

    return (docs.mapInArrow(run, schema).groupBy("bucket").applyInPandas(match, "block bigint, docs binary, counts binary")
            .groupBy("block").applyInPandas(total, "doc_id bigint, shared bigint"))


def count_shingles(sets: DataFrame) -> np.ndarray:
    """How often the n-grams of packed sets occur, in a table of fixed size that
    n-grams share by hash."""
    part_size = 2 ** SKETCH_BITS // SKETCH_PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 ** SKETCH_BITS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                codes = np.frombuffer(packed.as_buffer(), np.uint64)
                np.add.at(total, (codes >> U64(64 - SKETCH_BITS)).astype(np.int64), 1)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_PARTS), pa.int32()),
                                              pa.array([p.tobytes() for p in np.split(total, SKETCH_PARTS)], pa.binary())], ["part", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(part_size, np.int64)
        for counts in parts["counts"]:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"part": parts["part"][:1], "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    rows = sets.select("codes").mapInArrow(run, schema).groupBy("part").applyInPandas(add, schema).collect()
    return np.frombuffer(b"".join(row.counts for row in sorted(rows, key=lambda r: r.part)) or bytes(8 * 2 ** SKETCH_BITS), np.int64)


def rare_first(codes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The codes with their frequency level on top, sorted: rare n-grams come first,
    and equal n-grams stay equal."""
    return np.sort(levels[codes >> U64(64 - SKETCH_BITS)] << U64(56) | codes >> U64(8))


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    return np.minimum(255, 8 * np.log2(1 + counts)).astype(np.uint64)


def digest(codes: np.ndarray) -> bytes:
    """Tells sets apart: equal sets have equal digests."""
    return np.array([codes.sum(dtype=np.uint64), mix(codes ^ PLACES[63]).sum(dtype=np.uint64)]).tobytes()


def sign(docs: DataFrame, size: int) -> DataFrame:
    """For each document, the size of its set and a digest of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sets = shingle_sets(part.column(1), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(digest, sets), pa.binary())],
                    ["doc_id", "n_shingles", "digest"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary")


def pack_sets(docs: DataFrame, size: int) -> DataFrame:
    """The sets of documents, packed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sets = [s.tobytes() for s in shingle_sets(part.column(1), size)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["doc_id", "codes"])

    return docs.mapInArrow(run, "doc_id bigint, codes binary")


def post(sets: DataFrame, levels, percent: int, n_buckets: int) -> DataFrame:
    """The prefix n-grams of packed sets, dealt into buckets by hash."""
    names = ["codes", "docs", "sizes", "positions"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for doc, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = np.frombuffer(packed.as_buffer(), np.uint64)
                prefix = rare_first(own, levels.value)[:prefix_length(len(own), percent)]
                values = prefix, np.full(len(prefix), doc), np.full(len(prefix), len(own), np.int32), np.arange(len(prefix), dtype=np.int32)
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            if columns[0]:
                columns = [np.concatenate(c) for c in columns]
                buckets, packed = deal(columns, columns[0], n_buckets)
                yield pa.RecordBatch.from_arrays([buckets, *packed], ["bucket", *names])

    return sets.select("doc_id", "codes").mapInArrow(run, ", ".join(["bucket bigint", *(f"{n} binary" for n in names)]))


def meet(postings: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Edges between documents of one bucket that may be linked: those that share a
    prefix n-gram, have sizes close enough, and enough n-grams left after it."""
    code, doc, n, position = (np.concatenate([np.frombuffer(b, kind) for b in postings[name]]) for name, kind in
                              (("codes", np.uint64), ("docs", np.int64), ("sizes", np.int32), ("positions", np.int32)))
    order = np.lexsort((n, code))
    code, doc, n, position = code[order], doc[order], n[order].astype(np.int64), position[order].astype(np.int64)
    shared = np.zeros(len(code), bool)
    shared[1:] = code[1:] == code[:-1]
    shared[:-1] |= shared[1:]
    code, doc, n, position = code[shared], doc[shared], n[shared], position[shared]
    # The smallest partner that a document can have here leaves it the most room.
    groups = np.flatnonzero(np.diff(code, prepend=~code[:1]))
    smallest = np.repeat(n[groups], np.diff([*groups, len(code)]))
    partner = np.maximum(smallest, -(-percent * n // 100))
    enough = n - position >= least_shared(n, partner, percent)
    code, doc, n = code[enough], doc[enough], n[enough]
    # Sorted by size, a gap that is too wide between neighbours parts the group.
    apart = np.ones(len(code), bool)
    apart[1:] = (code[1:] != code[:-1]) | (100 * n[:-1] < percent * n[1:])
    first = doc[np.flatnonzero(apart)][np.cumsum(apart) - 1]
    return pd.DataFrame({"a": first, "b": doc})[first != doc].drop_duplicates()


def may_link(ids: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which sets (their n-grams `ids`, one set after the other) have enough n-grams in
    common with all others together to be linked with any, and in how many of these
    sets each n-gram is.

    Sets that are ruled out no longer make the n-grams of others common. That is
    repeated as long as it rules out more than a few."""
    starts = np.cumsum(sizes) - sizes
    need = least_shared(sizes, np.maximum(sizes.min(), -(-percent * sizes // 100)), percent)
    left = np.ones(len(sizes), bool)
    while True:
        before = left
        held = np.bincount(ids[np.repeat(left, sizes)], minlength=ids.max() + 1)
        left = left & (np.add.reduceat((held > 1).astype(np.int64)[ids], starts) >= need)
        if 100 * left.sum() >= 99 * before.sum():
            return left, held


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set (codes sorted from rare to frequent), the number of the first set
    it is connected to by links. Every pair that is not connected otherwise is
    compared once, if the filters let it through. Sets with the most common n-grams
    come first: most others are linked with them and need no turn of their own."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    possible, held = may_link(ids, sizes, percent)
    turns = np.argsort(-np.add.reduceat(held[ids], starts[:-1]) / sizes, kind="stable")

    # The most common n-grams are one bit each; of other common ones, only the number is kept.
    place = np.full(len(codes), COMMON_BITS)
    top = np.argsort(-held, kind="stable")[:COMMON_BITS]
    place[top] = np.arange(len(top))
    place = place[ids]
    bit = place < COMMON_BITS
    bits = np.zeros((len(sets), COMMON_BITS // 64), np.uint64)
    np.add.at(bits, (owner[bit], place[bit] // 64), U64(1) << (place[bit] % 64).astype(np.uint64))
    others_common = np.add.reduceat((~bit & (held[ids] > 1)).astype(np.int64), starts[:-1])

    posted = np.flatnonzero(np.arange(len(ids)) - starts[owner] < prefix_length(sizes, percent)[owner])
    posted = posted[np.argsort(ids[posted], kind="stable")]
    post_starts = np.searchsorted(ids[posted], np.arange(len(codes) + 1))

    label, done = np.arange(len(sets)), ~possible
    marked = np.zeros(len(codes), bool)
    while True:
        # Whatever is not connected has an end outside the largest component.
        largest = np.bincount(label).argmax()
        turns = turns[~done[turns]]
        open_ends = turns[label[turns] != largest]
        if not len(open_ends):
            return label
        one = open_ends[0]
        done[one] = True
        own = ids[starts[one]:starts[one + 1]]
        prefix = own[:prefix_length(sizes[one], percent)]
        lists = [posted[a:b] for a, b in zip(post_starts[prefix].tolist(), post_starts[prefix + 1].tolist(), strict=True)]
        # Long lists name most sets anyway.
        others = np.unique(owner[np.concatenate(lists)]) if sum(map(len, lists)) < len(sets) else np.arange(len(sets))
        others = others[~done[others] & (label[others] != label[one])]
        need = least_shared(sizes[one], sizes[others], percent)
        most = np.bitwise_count(bits[others] & bits[one]).sum(1, dtype=np.int64) + np.minimum(others_common[others], others_common[one])
        others, need = others[most >= need], need[most >= need]
        if not len(others):
            continue
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[ids[starts[o]:starts[o + 1]]]) for o in others.tolist()])
        marked[own] = False
        joined = np.unique(np.append(label[others[shared >= need]], label[one]))
        label[np.isin(label, joined)] = joined[0]


def pair_blocks(members: DataFrame, group_bytes: int) -> tuple[DataFrame, bool]:
    """The members of groups (`doc_id`, `component`, `codes`) with the pair of blocks
    (`low`, `high`) that they are compared in, and whether any group has several
    blocks. Each member of such a group has a row for every other block, so any two
    members meet in some pair."""
    n_blocks = F.ceil(F.sum(F.octet_length("codes")) / group_bytes).cast("int")
    large = written(members.groupBy("component").agg(n_blocks.alias("n_blocks")).where("n_blocks > 1"), "large-groups")
    if large.isEmpty():
        return members.withColumns({"low": F.lit(0), "high": F.lit(0)}), False
    blocks = members.join(F.broadcast(large), "component", "left").fillna(1, ["n_blocks"]).withColumn(
        "block", F.pmod(F.hash("doc_id"), "n_blocks")).withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
    return blocks.where("block <> other OR n_blocks = 1").select(
        "doc_id", "component", "codes", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")), True


def link_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per document (`doc_id` integer, `text`): `doc_id`, `n_shingles` (the
    size of its set) and `component_id`, the smallest doc_id that it reaches by links.

    Words are what lies between white space, with A-Z in lower case. A null, empty
    or blank text has no n-grams and is linked with nothing. Rows that repeat an id
    and its text each get their own row; a null id is linked with nothing. Other columns are not read."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = written(sign(docs, size), "signatures")
    n_buckets = 1 + (signed.agg(F.sum("n_shingles")).first()[0] or 0) // (4 * POSTINGS_PER_BUCKET)

    # Documents with equal sets are represented by the one with the smallest id.
    same = ["digest", "n_shingles"]
    smallest = written(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("own_id")), "distinct-sets")
    partly_shared = count_shared(docs, size, n_buckets).groupBy("doc_id").agg(F.max("shared").alias("shared"))
    open_sets = written(smallest.join(partly_shared, smallest["own_id"] == partly_shared["doc_id"])
                        .where(100 * F.col("shared") >= percent * F.col("n_shingles")).select("doc_id"), "open-sets")
    sets = written(pack_sets(docs.join(open_sets, "doc_id", "left_semi").dropDuplicates(["doc_id"]), size), "packed-sets")

    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(count_shingles(sets)))
    postings = (sets.agg(F.sum(F.octet_length("codes"))).first()[0] or 0) * (100 - percent) // 800
    buckets = post(sets, levels, percent, 1 + postings // POSTINGS_PER_BUCKET).groupBy("bucket")
    near = connected_components(buckets.applyInPandas(lambda p: meet(p, percent), "a bigint, b bigint"))
    near = near.union(near.select("component", "component").distinct())

    def link_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        label = link([rare_first(np.frombuffer(s, np.uint64), levels.value) for s in group["codes"]], percent)
        return pd.DataFrame({"own_id": group["doc_id"], "linked_id": group["doc_id"].to_numpy()[label]})

    members, split = pair_blocks(sets.join(near, sets["doc_id"] == near["node"]).select("doc_id", "component", "codes"), group_bytes)
    linked = members.groupBy("component", "low", "high").applyInPandas(link_group, "own_id bigint, linked_id bigint")
    if split:
        linked = connected_components(linked.toDF("a", "b")).toDF("own_id", "linked_id")
    classes = smallest.join(linked, "own_id", "left").select(*same, F.coalesce("linked_id", "own_id").alias("class_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return signed.join(classes, same, "left").select("doc_id", "n_shingles", component.alias("component_id"))
