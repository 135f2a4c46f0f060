"""Long passages that repeat anywhere in a corpus, found exactly to the byte.

Every stretch of `length` bytes is assigned to the piece inside it whose hash is
smallest. Equal stretches therefore share that piece, and neighbouring stretches
mostly do too, so a text becomes a short list of runs. Runs whose piece occurs only
once hold nothing repeated. Runs that are equal as a whole are repeated as a whole.
What remains are runs that agree in part, mostly at the edges of passages: their
texts are brought together and suffix-sorted, and neighbours in that order with a
common prefix of `length` bytes are repeats. Where very many different runs have the
same piece, as at the edges of a passage that much of the corpus holds, their
stretches are counted by digest instead, which any number of tasks can share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.llm.frames import arrow_schema, written
from clickpaths.llm.similar_documents import deal
from clickpaths.llm.suffixes import byte_sums, repeated_starts
from clickpaths.llm.words import SLICE_BYTES, U64, codes_between, mix, slices, string_bytes

REPEAT_BYTES = 400
# What a task handles at a time. Sorting takes some 100 bytes of memory for each byte of
# text, and a Python worker keeps much of that for later tasks.
RUNS_PER_BUCKET = 250_000
SORTED_BYTES = 1_000_000
# With more different runs than this, the stretches of a piece are counted by digest.
MANY_RUNS = 1000
BLOCK_STRETCHES = 250_000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of stretches with the same least piece: text, first and last start in it,
    a code of the piece, and a code of all bytes and the place of the piece in them."""
    piece = length // 2
    for first in range(0, len(data) - length + 1, SLICE_BYTES):
        own = data[first:first + SLICE_BYTES + length - 1]
        n = len(own) - length + 1
        sums, at = byte_sums(own), np.arange(len(own) - piece + 1)
        pieces = codes_between(sums, at, at + piece)
        least = sliding_least(pieces >> U64(32) << U64(32) | at.astype(np.uint64), length - piece + 1)
        least = (least & U64(0xFFFFFFFF)).astype(np.int64)
        starts = at[:n]
        text = np.searchsorted(offsets, first + starts, "right") - 1
        within = first + starts + length <= offsets[text + 1]
        starts, text, least = starts[within], text[within], least[within]
        edge = np.ones(len(starts), bool)
        edge[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        edge = np.flatnonzero(edge)
        if len(edge):
            begin, end, least = starts[edge], starts[np.append(edge[1:], len(starts)) - 1], least[edge]
            region = mix(codes_between(sums, begin, end + length) + (least - begin).astype(np.uint64))
            base = first - offsets[text[edge]]
            yield text[edge], begin + base, end + base, pieces[least], region


def post(texts: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """The runs of all texts, dealt into buckets by their piece. Within a partition,
    equal texts are posted once."""
    names = ["keys", "starts", "ends", "pieces", "regions"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            fresh = [key not in seen and not seen.add(key) for key in batch.column(0).to_pylist()]
            batch = batch.filter(pa.array(fresh, pa.bool_()))
            for part in slices(batch, 1):
                keys = np.array(part.column(0).to_pylist(), "S16").view("V16")
                for text, *columns in runs(*string_bytes(part.column(1)), length):
                    columns = [keys[text], *columns]
                    bucket = (mix(columns[3]) % U64(n_buckets)).astype(np.int64)
                    order = np.argsort(bucket, kind="stable")
                    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                    ends = [*edges[1:].tolist(), len(order)]
                    packed = [pa.array([c[order[a:b]].tobytes() for a, b in zip(edges.tolist(), ends, strict=True)], pa.binary())
                              for c in columns]
                    yield pa.RecordBatch.from_arrays([pa.array(bucket[order[edges]]), *packed], ["bucket", *names])

    return texts.select("key", "text").mapInArrow(run, ", ".join(["bucket bigint", *(f"{n} binary" for n in names)]))


def match_runs(posted: pd.DataFrame, many_runs: int) -> pd.DataFrame:
    """The runs of a bucket whose piece occurs again: `whole` if the whole run does,
    `compare` if it must be compared with other runs, or `count` instead if these are
    more than `many_runs`. Of equal runs one is compared or counted."""
    key, start, end, piece, region = (np.concatenate([np.frombuffer(b, kind) for b in posted[name]]) for name, kind in (
        ("keys", "V16"), ("starts", np.int64), ("ends", np.int64), ("pieces", np.uint64), ("regions", np.uint64)))
    order = np.lexsort((region, piece))
    key, start, end, piece, region = (c[order] for c in (key, start, end, piece, region))
    new_piece = np.diff(piece, prepend=~piece[:1]) != 0
    new_region = new_piece | (np.diff(region, prepend=~region[:1]) != 0)
    count = lambda new: np.diff(np.append(np.flatnonzero(new), len(new)))[np.cumsum(new) - 1]
    regions = np.add.reduceat(new_region, np.flatnonzero(new_piece))[np.cumsum(new_piece) - 1]
    whole, compare = count(new_region) > 1, new_region & (regions > 1)
    keep, many = whole | compare, regions > many_runs
    return pd.DataFrame({"key": [k.tobytes() for k in key[keep]], "start": start[keep], "end": end[keep],
                         "piece": piece[keep].view(np.int64), "whole": whole[keep],
                         "compare": (compare & ~many)[keep], "count": (compare & many)[keep]})


def gather_regions(texts: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """The bytes of all runs to compare, dealt into buckets by their piece."""
    schema = "bucket bigint, key binary, start bigint, end bigint, bytes binary"
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(*(batch.column(i) for i in range(3)), strict=True):
                data = text.as_py().encode()
                rows = [{"bucket": r["piece"] % n_buckets, "key": key.as_py(), "start": r["start"], "end": r["end"],
                         "bytes": data[r["start"]:r["end"] + length]} for r in found.as_py() if r["compare"]]
                yield pa.RecordBatch.from_pylist(rows, schema=out)

    return texts.where(F.exists("runs", lambda r: r["compare"])).select("key", "text", "runs").mapInArrow(run, schema)


def compare_regions(regions: pd.DataFrame, length: int) -> pd.DataFrame:
    """Stretches of repeated starts within the regions of one bucket."""
    sizes = regions["bytes"].str.len().to_numpy()
    begin = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(regions["bytes"]), np.uint8)
    wanted = np.arange(len(text)) - np.repeat(begin, sizes) <= np.repeat(sizes - length, sizes)
    found = np.flatnonzero(repeated_starts(text, wanted, length))
    region = np.repeat(np.arange(len(sizes)), sizes)[found]
    edge = np.ones(len(found), bool)
    edge[1:] = (np.diff(found) > 1) | (np.diff(region) > 0)
    first, last = found[edge], found[np.append(np.flatnonzero(edge)[1:], len(found)) - 1] if len(found) else found
    region = region[edge]
    base = regions["start"].to_numpy()[region] - begin[region]
    return pd.DataFrame({"key": regions["key"].to_numpy()[region], "start": first + base, "end": last + base})


def join_starts(key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring starts in a text as stretches: key, first and last start."""
    halves = key.view(np.uint64).reshape(-1, 2)
    order = np.lexsort((start, halves[:, 1], halves[:, 0]))
    key, start, halves = key[order], start[order], halves[order]
    edge = np.ones(len(start), bool)
    edge[1:] = (halves[1:] != halves[:-1]).any(1) | (np.diff(start) != 1)
    return key[edge], start[edge], start[np.append(edge[1:], True)[:len(edge)]]


def order_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal digests together and, in that order, which are the
    first of their kind and which occur several times."""
    order = np.lexsort(digests.T)
    first = np.ones(len(order), bool)
    first[1:] = (digests[order[1:]] != digests[order[:-1]]).any(1)
    several = ~first
    several[:-1] |= ~first[1:]
    return order, first, several


def post_stretches(texts: DataFrame, length: int, n_buckets: int) -> DataFrame:
    """The digests of all stretches to count, dealt into buckets.

    What a task finds twice in its own block of stretches is repeated, so it passes
    on the places (rows without digests) and the digest once, with -1 for its start.
    So no digest is gathered more than once per block."""
    schema = "bucket bigint, digests binary, keys binary, starts binary, ends binary"
    out = arrow_schema(schema)

    def look(digests: list[bytes], keys: list[bytes], starts: list[np.ndarray], turn: int) -> pa.RecordBatch:
        codes = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        order, first, several = order_digests(codes)
        key = np.repeat(np.array(keys, "S16").view("V16"), [len(s) for s in starts])[order]
        start = np.concatenate(starts)[order]
        found = [column.tobytes() for column in join_starts(key[several], start[several])]
        start[several] = -1
        codes = codes[order[first]]
        buckets, packed = deal([codes, key[first], start[first]], codes[:, 0], n_buckets)
        n = len(buckets)
        own, rest = [[turn % n_buckets], [None], *([f] for f in found)], [buckets, *packed, [None] * n]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(a, f.type), b if isinstance(b, pa.Array) else pa.array(b, f.type)])
             for a, b, f in zip(own, rest, out, strict=True)], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, total, digests, keys, starts = TaskContext.get().partitionId(), 0, [], [], []
        for batch in batches:
            for key, text, found in zip(*(batch.column(i) for i in range(3)), strict=True):
                data = text.as_py().encode()
                for r in found.as_py():
                    if r["count"]:
                        own = range(r["start"], r["end"] + 1)
                        digests.append(b"".join(hashlib.blake2b(data[i:i + length], digest_size=16).digest() for i in own))
                        keys.append(key.as_py())
                        starts.append(np.array(own))
                        total += len(own)
                    if total > BLOCK_STRETCHES:
                        yield look(digests, keys, starts, turn)
                        turn, total, digests, keys, starts = turn + 1, 0, [], [], []
        if total:
            yield look(digests, keys, starts, turn)

    return texts.where(F.exists("runs", lambda r: r["count"])).select("key", "text", "runs").mapInArrow(run, schema)


def match_stretches(posted: pd.DataFrame) -> pd.DataFrame:
    """Stretches of repeated starts, from the digests of one bucket."""
    found, posted = posted[posted["digests"].isna()], posted[posted["digests"].notna()]
    unpack = lambda column, kind: np.frombuffer(b"".join(column), kind)
    order, _, several = order_digests(unpack(posted["digests"], np.uint64).reshape(-1, 2))
    key, start = unpack(posted["keys"], "V16")[order], unpack(posted["starts"], np.int64)[order]
    several &= start >= 0
    own = join_starts(key[several], start[several])
    key, start, end = (np.concatenate([a, unpack(found[name], a.dtype)]) for a, name in zip(own, ("keys", "starts", "ends"), strict=True))
    return pd.DataFrame({"key": [k.tobytes() for k in key], "start": start, "end": end})


def cut(text: bytes, found: list[tuple[int, int]], length: int) -> tuple[list[dict], str]:
    """The joined spans of bytes that the repeated stretches cover, and the digest of the rest."""
    spans, kept, reach = [], hashlib.sha256(), 0
    for start, end in sorted(found):
        if spans and start <= reach:
            reach = spans[-1]["end"] = max(reach, end + length)
        else:
            kept.update(text[reach:start])
            reach = end + length
            spans.append({"start": start, "end": reach})
    kept.update(text[reach:])
    return spans, kept.hexdigest()


def find_repeated_passages(docs: DataFrame, length: int = REPEAT_BYTES, id_column: str = "doc_id",
                           text_column: str = "text", many_runs: int = MANY_RUNS) -> DataFrame:
    """One row per document: `doc_id`, `n_bytes`, `spans` of the UTF-8 bytes covered
    by any `length` bytes that also start elsewhere in the corpus (in the same text
    too), and `kept_sha256` of the remaining bytes.

    A null text is empty. Repeated rows count as separate documents, so they repeat
    each other. Other columns are not read."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 1 + size // (length // 4) // RUNS_PER_BUCKET
    matched = post(docs, length, n_buckets).groupBy("bucket").applyInPandas(
        lambda posted: match_runs(posted, many_runs),
        "key binary, start bigint, end bigint, piece bigint, whole boolean, compare boolean, count boolean")
    # A text has at most one run for each of its bytes.
    per_text = matched.groupBy("key").agg(F.collect_list(F.struct("start", "end", "piece", "whole", "compare", "count")).alias("runs"))

    # Each distinct text once; its bytes are needed further only where something may repeat.
    distinct = docs.groupBy("key").agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    copied = (F.col("copies") > 1) & (F.octet_length("text") >= length)
    texts = written(distinct.join(per_text, "key", "left").select(
        "key", copied.alias("copied"), F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha256"),
        F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "runs"), "repeat-texts")

    compared, counted = texts.select(F.explode("runs").alias("run")).agg(
        F.sum(F.expr("run.end - run.start") + F.when(F.col("run.compare"), length)),
        F.sum(F.expr("run.end - run.start") + F.when(F.col("run.count"), 1))).first()
    partial = gather_regions(texts, length, 1 + (compared or 0) // SORTED_BYTES).groupBy("bucket").applyInPandas(
        lambda regions: compare_regions(regions, length), "key binary, start bigint, end bigint")
    if counted:
        partial = partial.union(post_stretches(texts, length, 1 + counted // BLOCK_STRETCHES).groupBy("bucket").applyInPandas(
            match_stretches, "key binary, start bigint, end bigint"))
    partial = partial.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("partial"))

    schema = "key binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept_sha256 string"
    out = arrow_schema(schema)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, n_bytes, text, whole, part in zip(*batch.columns, strict=True):
                found = [(r["start"], r["end"]) for r in [*(whole.as_py() or ()), *(part.as_py() or ())]]
                spans, kept = cut(text.as_py().encode(), found, length)
                rows.append({"key": key.as_py(), "n_bytes": n_bytes.as_py(), "spans": spans, "kept_sha256": kept})
            yield pa.RecordBatch.from_pylist(rows, schema=out)

    whole = F.filter("runs", lambda r: r["whole"])
    some = texts.where("NOT copied AND runs IS NOT NULL").join(partial, "key", "left").select(
        "key", "n_bytes", "text", whole.alias("whole"), "partial").mapInArrow(remove, schema)
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_bytes").alias("end")))
    nothing = F.array().cast("array<struct<start: bigint, end: bigint>>")
    rest = texts.where("copied OR runs IS NULL").select(
        "key", "n_bytes", F.when(F.col("copied"), everything).otherwise(nothing).alias("spans"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(F.col("sha256")).alias("kept_sha256"))
    return docs.select("doc_id", "key").join(some.unionByName(rest), "key").drop("key")
