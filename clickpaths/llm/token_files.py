"""Token ids in compact binary files.

The more frequent an id is in the corpus, the smaller the number that stands for
it, and a number takes one to four bytes. Control bytes, kept apart from the data,
hold the lengths of four numbers each, so numpy decodes whole documents by table
lookup. A set of files is a folder with two Parquet tables: `ranks`, the id for
each number, and `documents`, the two byte strings of each document in the order
of document ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpaths.llm.frames import arrow_schema, map_texts, written
from clickpaths.llm.tokens import ID, default_tokenizer, encoder

END_ID = 2
# For each control byte, the lengths of its four numbers.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of some numbers below 2**32."""
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros((-(-len(numbers) // 4), 4), np.uint8)
    fours.ravel()[:len(numbers)] = extra
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    data = numbers.astype(ID).view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` numbers that `pack` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view(ID).ravel()


def count_ids(ids: DataFrame) -> DataFrame:
    """How often each id occurs, `id` and `n`, from packed `ids`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                found = np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return ids.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every whole text, adds `end_id`, and writes the files to `folder`,
    which must not exist. A null text has only the end id. Documents are in
    ascending order of their ids, nulls first; rows that repeat an id stay next to
    each other. Other columns are not read."""
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], ID).tobytes()
    wide = encoder(path).tokenizer.get_vocab_size() > 2 ** 16
    if wide:
        raise ValueError("the tokenizer has more than 65,536 ids")
    short = lambda text: (np.frombuffer(encoder(path)(text) + end, ID).astype(np.uint16).tobytes(),)
    ids = written(map_texts(docs, id_column, text_column, short, "ids binary"), "token-ids")

    # One row for each id of the vocabulary at most.
    counts = count_ids(ids).orderBy(F.desc("n"), "id").collect()
    spark = docs.sparkSession
    spark.createDataFrame([(rank, row.id) for rank, row in enumerate(counts)], "rank int, id bigint").coalesce(1).write.parquet(f"{folder}/ranks")
    ranks = np.zeros(2 ** 16, np.uint32)
    ranks[[row.id for row in counts]] = np.arange(len(counts))

    id_type = ids.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens bigint, control binary, data binary, part int, start bigint"
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs documents and counts the tokens before each in its partition."""
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            numbers = [ranks[np.frombuffer(packed.as_buffer(), np.uint16)] for packed in batch.column(1)]
            control, data = zip(*map(pack, numbers), strict=True) if numbers else ((), ())
            lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
            ends = before + np.cumsum(lengths)
            before += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array(control, pa.binary()), pa.array(data, pa.binary()),
                 pa.array(np.full(len(numbers), part, np.int32)), pa.array(ends - lengths)], schema=out)

    # Sorted before they are packed: choosing the ranges runs all steps before it once more.
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/documents")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: `doc_id`, `start` (the ids of all documents before it),
    `n_tokens` and `ids`, packed as little-endian 32-bit numbers."""
    ids = np.zeros(2 ** 16, ID)
    for row in spark.read.parquet(f"{folder}/ranks").collect():
        ids[row["rank"]] = row["id"]
    docs = spark.read.parquet(f"{folder}/documents")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each partition that was written, so small enough to broadcast at any size.
    parts = F.broadcast(docs.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before")))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, start bigint, n_tokens bigint, ids binary"
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = zip(batch.column(4), batch.column(5), batch.column(3).to_pylist(), strict=True)
            unpacked = [ids[unpack(control.as_buffer(), data.as_buffer(), n)].tobytes() for control, data, n in read]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(unpacked, pa.binary())], schema=out)

    decoded = docs.select("doc_id", "part", "start", "n_tokens", "control", "data").mapInArrow(run, schema)
    return decoded.join(parts, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
