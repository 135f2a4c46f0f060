"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickpaths.config import new_work_dir

FLUSH_ROWS = 2000
# The longest list of keys that goes to the rows instead of the rows to it: some 100 MB.
MOST_BROADCAST = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes a frame once to the cluster's shared folder and reads it back, so
    later steps neither repeat its work nor depend on the executors that did it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose `column` is not among `keys`. The keys are written out and counted
    first. Up to a million of them are broadcast, so that the rows, which may hold long
    texts, stay where they are; beyond that both sides are shuffled."""
    gone = written(keys.select(column).distinct(), "dropped-keys")
    return rows.join(F.broadcast(gone) if gone.count() <= MOST_BROADCAST else gone, column, "left_anti")


def map_texts(docs: DataFrame, id_column: str, text_column: str, fn: Callable[[str], tuple],
              fields: str) -> DataFrame:
    """One output row per document: its id, then the values that `fn` returns for
    its text. A null text reads as empty. `fields` names those values as in a
    schema string. Rows are handled one at a time, in Arrow batches."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {fields}"
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, FLUSH_ROWS):
                part = batch.slice(first, FLUSH_ROWS)
                values = list(zip(*(fn(text.as_py()) for text in part.column(1)), strict=True))
                columns = [part.column(0).cast(out.field(0).type)]
                columns += [pa.array(v, out.field(i + 1).type) for i, v in enumerate(values)]
                yield pa.RecordBatch.from_arrays(columns, schema=out)

    return source.mapInArrow(run, schema)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """The Arrow form of a schema."""
    return to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
