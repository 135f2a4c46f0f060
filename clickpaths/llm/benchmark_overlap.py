"""Benchmark passages in training documents, by Wu-Manber multi-pattern search.

A pattern is a run of benchmark words. For the last block of words under a window,
a shift table says how far the search may jump without missing a pattern. Where it
says zero, the patterns ending in that block are looked up by the block's hash and
compared word by word. Many stretches of text are searched side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpaths.llm.frames import arrow_schema, written
from clickpaths.llm.words import ALPHANUMERIC, U64, mix, slices, split_words, string_bytes

WINDOW_WORDS = 13
SHIFT_BITS = 16
STRETCH = 512
PAIR = U64(0x9E3779B97F4A7C15)


@dataclass
class Patterns:
    """Distinct word runs of one length, sorted by the hash of their last block."""
    length: int
    words: np.ndarray
    blocks: np.ndarray
    shifts: np.ndarray
    items: list[np.ndarray]


def block_hashes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the blocks of `size` words (1 or 2) that end at `at`."""
    return words[at] if size == 1 else mix(words[at] + words[at - 1] * PAIR)


def block_size(length: int) -> int:
    return min(2, length)


def build_patterns(items: list[np.ndarray], window: int = WINDOW_WORDS) -> list[Patterns]:
    """The patterns of items given as word codes, grouped by length: every run of
    `window` words of an item, or all its words if it has fewer."""
    runs: dict[int, dict[bytes, set[int]]] = {}
    for number, words in enumerate(items):
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            runs.setdefault(length, {}).setdefault(words[start:start + length].tobytes(), set()).add(number)
    found = []
    for length, owners in runs.items():
        words = np.frombuffer(b"".join(owners), np.uint64).reshape(-1, length)
        size = block_size(length)
        blocks = block_hashes(words.T, np.array([length - 1]), size)[0]
        order = np.argsort(blocks, kind="stable")
        shifts = np.full(2 ** SHIFT_BITS, length - size + 1, np.int64)
        for end in range(size - 1, length):
            ends_here = block_hashes(words.T, np.array([end]), size)[0] >> U64(64 - SHIFT_BITS)
            shifts[ends_here] = np.minimum(shifts[ends_here], length - 1 - end)
        owned = [np.array(sorted(v)) for v in owners.values()]
        found.append(Patterns(length, words[order], blocks[order], shifts, [owned[i] for i in order]))
    return found


def search(patterns: Patterns, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence in `words`: its last word and its pattern's number."""
    size, ends, numbers = block_size(patterns.length), [], []
    at = np.arange(patterns.length - 1, len(words), STRETCH)
    limit = np.minimum(at + STRETCH, len(words))
    while len(at):
        blocks = block_hashes(words, at, size)
        shift = patterns.shifts[blocks >> U64(64 - SHIFT_BITS)]
        stop = np.flatnonzero(shift == 0)
        if len(stop):
            low = np.searchsorted(patterns.blocks, blocks[stop], "left")
            count = np.searchsorted(patterns.blocks, blocks[stop], "right") - low
            end = np.repeat(at[stop], count)
            number = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            same = np.ones(len(end), bool)
            for back in range(patterns.length):
                same &= words[end - back] == patterns.words[number, patterns.length - 1 - back]
            ends.append(end[same])
            numbers.append(number[same])
        at = at + np.maximum(shift, 1)
        going = at < limit
        at, limit = at[going], limit[going]
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(ends or empty), np.concatenate(numbers or empty)


def overlaps(patterns: list[Patterns], words) -> tuple[list[list[dict]], list[list[int]]]:
    """For each text, the runs of words covered by occurrences and the numbers of
    the items that occur. An occurrence lies within one text."""
    n_texts = len(words.starts) - 1
    cover, pairs = np.zeros(len(words.codes) + 1, np.int64), []
    for group in patterns:
        end, number = search(group, words.codes)
        begin = end - group.length + 1
        within = words.text[begin] == words.text[end]
        begin, end, number = begin[within], end[within], number[within]
        np.add.at(cover, begin, 1)
        np.add.at(cover, end + 1, -1)
        pairs += {(text, item) for text, n in set(zip(words.text[end].tolist(), number.tolist(), strict=True))
                  for item in group.items[n].tolist()}
    spans: list[list[dict]] = [[] for _ in range(n_texts)]
    items: list[list[int]] = [[] for _ in range(n_texts)]
    hit = np.cumsum(cover[:-1]) > 0
    edge = np.ones(len(hit), bool)
    edge[1:] = (hit[1:] != hit[:-1]) | (words.text[1:] != words.text[:-1])
    starts = np.flatnonzero(edge)
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(hit)], strict=False):
        if hit[start]:
            text = words.text[start]
            spans[text].append({"start": start - words.starts[text], "end": end - words.starts[text]})
    for text, item in sorted(set(pairs)):
        items[text].append(item)
    return spans, items


def scan(docs: DataFrame, items: list[tuple[str | None, str]], window: int) -> DataFrame:
    """`doc_id`, `n_words`, covered `spans` of words and ids of occurring `items`."""
    codes = []
    for _, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        codes.append(split_words(data, np.array([0, len(data)]), ALPHANUMERIC).codes)
    shared = docs.sparkSession.sparkContext.broadcast((build_patterns(codes, window), [i for i, _ in items]))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, names = shared.value
        for batch in batches:
            for part in slices(batch, 1):
                words = split_words(*string_bytes(part.column(1)), ALPHANUMERIC)
                spans, found = overlaps(patterns, words)
                found = [sorted({names[i] for i in row if names[i] is not None}) for row in found]
                columns = [part.column(0).cast(out.field(0).type), np.diff(words.starts), spans, found]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return docs.mapInArrow(run, schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            block_bytes: int = 32_000_000) -> DataFrame:
    """One row per document (`doc_id`, `text`): `doc_id`, `n_words`, `n_hit` (words
    inside a benchmark passage), `spans` of such words and the ids `items` of the
    benchmark items (`item_id`, `text`) that occur, sorted as strings.

    A passage is `window` consecutive words of an item, or all of a shorter item.
    Null and empty texts have no words. An item without an id is searched for but
    not listed, and repeated items are listed once. The benchmark is searched in
    blocks of about `block_bytes` of text, each broadcast for one pass over the
    documents. Rows that repeat an id, or have none, each get their own row."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    if n_blocks > 1:
        # Written once, so that a row has the same number in every pass.
        row = F.struct(F.monotonically_increasing_id().alias("row"), "doc_id")
        docs = written(docs.select(row.alias("doc_id"), "text"), "numbered-documents")
    passes = None
    for block in range(n_blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        found = scan(docs, [tuple(item) for item in items], window)
        passes = found if passes is None else passes.unionByName(found)
    if n_blocks > 1:
        passes = passes.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).withColumn("doc_id", F.col("doc_id.doc_id"))
    covered = F.expr("""aggregate(spans, struct(0L AS n, 0L AS reach), (a, s) -> struct(
        a.n + greatest(0L, s.end - greatest(s.start, a.reach)) AS n, greatest(a.reach, s.end) AS reach), a -> a.n)""")
    return passes.select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")
