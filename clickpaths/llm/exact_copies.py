"""Exact copies of documents, found by content-defined chunk recipes.

A text is cut where its own content says so, so equal passages give equal chunks
wherever they stand. A table of the distinct chunks gives each a short identifier and
verifies that no two share one. A document becomes the ordered list of its chunks'
identifiers, its recipe, and documents with equal recipes are copies. The digest of
the whole text confirms each group. A long text is read once and never moves: only
digests and identifiers are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpaths.llm.frames import without_keys, written

# A chunk runs to the first sentence or line end after 512 characters, or to 8,192 characters.
CHUNK = r"(?s).{512,8191}?[.!?\n]|.{1,8192}"
# An identifier is this much of a chunk's SHA-256, or all of it where that much is not unique.
ID_BYTES = 8
# Groups of so many copies are joined by broadcast: there is at most one for so many documents.
LARGE_GROUP = 100_000


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is. `lower` does just
    that on pure ASCII, where it is much faster than `translate`."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def chunk_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `row` (a number of its own), `digests` (the
    SHA-256 of its chunks, in order) and `text_sha256` of the whole normalised text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    return (docs.select(F.col(id_column).alias("doc_id"), lower_ascii(text).alias("text"))
            .select("doc_id", F.monotonically_increasing_id().alias("row"),
                    F.transform(chunks, lambda c: F.unhex(F.sha2(c, 256))).alias("digests"), F.sha2("text", 256).alias("text_sha256")))


def shared_identifiers(rows: DataFrame, id_bytes: int = ID_BYTES) -> list[bytes]:
    """The identifiers that stand for more than one of the distinct chunks. Of n chunks,
    about n * n / 2**65 pairs share one: none for billions, some thousands for 10**12."""
    chunks = rows.select(F.explode("digests").alias("digest")).groupBy("digest").agg(F.count("*").alias("places"))
    identifiers = chunks.groupBy(F.substring("digest", 1, id_bytes).alias("id")).agg(F.count("*").alias("chunks"))
    return [bytes(row.id) for row in identifiers.where("chunks > 1").select("id").collect()]


def with_recipes(rows: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """The rows of `chunk_digests` with `recipe`, the verified identifiers, for the digests."""
    shared = F.array(*(F.lit(identifier) for identifier in shared_identifiers(rows, id_bytes))).cast("array<binary>")

    def identifier(digest: Column) -> Column:
        short = F.substring(digest, 1, id_bytes)
        return F.when(F.array_contains(shared, short), digest).otherwise(short)

    return rows.withColumn("recipe", F.transform("digests", identifier)).drop("digests")


def group_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per document: `doc_id`, `keep_id` (the largest doc_id among equal
    texts), `group_size`, `kept` and `text_sha256`.

    Texts are equal when identical after lower-casing A-Z. A null text equals an
    empty one. Of rows that repeat the largest doc_id too, exactly one is kept. A
    null doc_id is kept only where no copy has an id. An empty table gives an empty
    one. Other columns are not read."""
    rows = with_recipes(written(chunk_digests(docs, id_column, text_column), "chunk-digests"), id_bytes)
    groups = written(rows.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"),
        F.min("text_sha256").alias("least"), F.max("text_sha256").alias("most")), "copy-groups")
    confirmed = F.when(F.col("least") == F.col("most"), F.col("last")).otherwise(F.raise_error(F.lit("equal recipes of different texts")))
    groups = groups.select("recipe", confirmed.alias("last"), "group_size")
    large = F.broadcast(groups.where(F.col("group_size") >= LARGE_GROUP))
    others = rows.join(large, "recipe", "left_anti").join(groups.where(F.col("group_size") < LARGE_GROUP), "recipe")
    return rows.join(large, "recipe").unionByName(others).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts, one row with the largest
    doc_id stays. All columns are kept.

    Only the ids and digests of the rows that go are looked up (see `without_keys`)."""
    key = lambda doc_id, digest: F.concat_ws(":", doc_id, digest)
    text = lower_ascii(F.coalesce(F.col(text_column), F.lit("")))
    keyed = docs.withColumn("_key", key(F.col(id_column), F.sha2(text, 256)))
    surplus = written(group_copies(docs, id_column, text_column).where("not kept").select(
        key("doc_id", "text_sha256").alias("_key"), (F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("repeats")), "surplus")
    once = without_keys(keyed, surplus, "_key")
    # A row that repeats the id of the one that stays has the same key: one of them stays.
    repeats = surplus.where("repeats").select("_key").distinct()
    if not repeats.isEmpty():
        once = once.unionByName(keyed.join(repeats, "_key", "left_semi").dropDuplicates(["_key"]))
    return once.select(*docs.columns)
