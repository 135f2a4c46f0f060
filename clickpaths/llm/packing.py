"""Packing documents into training sequences of fixed length.

Only the number of pieces of each length matters to the plan, so it is made from
that small table. Starting with the longest pieces, each gap is closed exactly by
one, two or three other lengths where such a sum is available, and by the longest
piece that fits where not. One decision covers as many sequences as the counts
allow. Each piece then finds its place by its length and its number among the
pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpaths.llm.frames import arrow_schema, written
from clickpaths.llm.tokens import ID, default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0


class Supply:
    """How many pieces of each length are left, with an index of the sums of two."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.astype(np.int64)
        self.index_pairs()

    def index_pairs(self) -> None:
        """Marks every length that is the sum of two available ones."""
        there = np.flatnonzero(self.left)
        self.pairs = np.zeros(2 * len(self.left), bool)
        for length in there:
            self.pairs[length + there] = True

    def single(self, gap: int) -> list[int]:
        return [gap] if self.left[gap] else []

    def pair(self, gap: int) -> list[int]:
        """The two available lengths that fill the gap, as uneven as possible."""
        if gap < 2 or not self.pairs[gap]:
            return []
        small = np.arange(1, gap // 2 + 1)
        fits = (self.left[small] > 0) & (self.left[gap - small] > (small * 2 == gap))
        return [gap - int(small[fits][0]), int(small[fits][0])] if fits.any() else []

    def triple(self, gap: int) -> list[int]:
        first = np.arange(gap - 2, 0, -1)
        for length in first[(self.left[first] > 0) & self.pairs[gap - first]].tolist():
            self.left[length] -= 1
            rest = self.pair(gap - length)
            self.left[length] += 1
            if rest:
                return [length, *rest]
        return []

    def best(self, gap: int) -> list[int]:
        """The longest available piece that fits."""
        fits = np.flatnonzero(self.left[1:gap + 1])
        return [int(fits[-1]) + 1] if len(fits) else []


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences for `counts[n]` pieces of each length n: (how many, their lengths)."""
    supply, plan, since = Supply(counts), [], 0
    for longest in range(capacity, 0, -1):
        while supply.left[longest]:
            lengths, gap = [], capacity
            chosen = [longest]
            while chosen:
                for length in chosen:
                    supply.left[length] -= 1
                lengths += chosen
                gap -= sum(chosen)
                chosen = gap and (supply.single(gap) or supply.pair(gap) or supply.triple(gap) or supply.best(gap))
            used = Counter(lengths)
            for length, n in used.items():
                supply.left[length] += n
            times = min(int(supply.left[length]) // n for length, n in used.items())
            for length, n in used.items():
                supply.left[length] -= n * times
            plan.append((times, lengths))
            since += 1
            if since % 256 == 0:
                supply.index_pairs()
    return plan


def places(plan: list[tuple[int, list[int]]], capacity: int) -> np.ndarray:
    """The plan as rows (length, number of its first piece, first sequence, pieces
    side by side, offset), sorted by length and number."""
    rows, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, lengths in plan:
        offset = 0
        for length, n in Counter(lengths).items():
            rows.append((length, taken[length], sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, separator_id: int) -> DataFrame:
    """One row per piece, numbered (`rank`) among those of its length in its `part`."""
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, "
              "ids_crc32 bigint, part int, rank bigint")
    out = arrow_schema(schema)
    end = np.array([separator_id], ID).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            owners, rows = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder(tokenizer)(text.as_py()) + end
                for piece, start in enumerate(range(0, len(ids), capacity * ID.itemsize)):
                    own = ids[start:start + capacity * ID.itemsize]
                    length = len(own) // ID.itemsize
                    owners.append(row)
                    rows.append((piece, piece * capacity, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            columns = [pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), list(out)[1:], strict=True)] if rows else [
                pa.array([], f.type) for f in list(out)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), *columns], schema=out)

    return docs.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   separator_id: int = SEPARATOR_ID, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: `doc_id`, `piece`, `start` in the document, `length`,
    `ids_crc32` of its ids, `sequence_id` and `offset` in that sequence.

    A document is its ids and then `separator_id`. Only one longer than `capacity`
    is cut. A null or empty text is a piece of one id. Other columns are not read."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    pieces = written(cut_pieces(source, tokenizer or default_tokenizer(), capacity, separator_id), "pieces")

    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length
        counts[row.length] = row["count"]
    plan = places(plan_sequences(counts, capacity), capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("part", "length").count().select(
        "part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(parts, ["part", "length"]).select(*pieces.columns[:5], (F.col("before") + F.col("rank")).alias("rank"))
    schema = f"{numbered.drop('rank').schema.simpleString()[7:-1]},sequence_id:bigint,offset:bigint"
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            place = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            sequence, beside = np.divmod(rank - place[:, 1], place[:, 3])
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(place[:, 2] + sequence),
                                              pa.array(place[:, 4] + beside * length)], schema=out)

    return numbered.mapInArrow(run, schema)
