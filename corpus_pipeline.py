"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, written as Parquet: toxic
documents go, then exact copies, then near copies, then documents with benchmark
passages, and the rest is packed. Every stage but the last returns the columns of
`documents` as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpaths.llm.benchmark_overlap import find_benchmark_passages
from clickpaths.llm.exact_copies import drop_copies
from clickpaths.llm.frames import without_keys, written
from clickpaths.llm.jobs import TOXIC_CHANCE, contaminated, read_table
from clickpaths.llm.packing import pack_documents
from clickpaths.llm.similar_documents import link_documents
from clickpaths.llm.toxicity import fit_severity, score_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model does not reject. Without labels all stay."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_severity(docs, model, "_severity", "_toxic_chance")
    return scored.where(F.col("_toxic_chance") < TOXIC_CHANCE).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    return drop_copies(docs).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest id.
    Documents without an id stay."""
    return without_keys(docs, link_documents(docs).where("component_id <> doc_id"), "doc_id").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in 20 lies in a benchmark passage."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).where(contaminated())
    return without_keys(docs, found, "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
