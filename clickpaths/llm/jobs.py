"""Ready-made corpus jobs, each taking (spark, tables_folder) and returning a
DataFrame with one row per document, page or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpaths.config import let_workers_import, new_work_dir
from clickpaths.llm import (
    benchmark_overlap,
    credentials,
    exact_copies,
    packing,
    page_text,
    private_data,
    repeated_passages,
    similar_documents,
    token_files,
    toxicity,
    url_rules,
)
from clickpaths.plans import catalog

# A document is contaminated when at least one word in 20 lies in a benchmark passage.
CONTAMINATED_SHARE = 20
# A document counts as toxic from this chance on.
TOXIC_CHANCE = 0.5
# Sites to take and to leave, the longest fitting one decides.
SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return catalog.read_table(spark, tables, name)


def span_list(spans: str) -> Column:
    """An array of spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_SHARE >= F.col("n_words"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and how many of their words do."""
    found = benchmark_overlap.find_benchmark_passages(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def credential_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    found = credentials.find_credentials(read_table(spark, tables, "documents"))
    kinds = F.lit([*credentials.BASE_KINDS, credentials.ADDED_KIND])
    by_start = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return found.withColumn("found", by_start).select(
        "doc_id", *(count_kind("base", kind).alias(f"n_{kind}") for kind in credentials.BASE_KINDS),
        F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("found").alias("spans"))


def private_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold personal data."""
    found = private_data.find_private_data(read_table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*private_data.BASE_KINDS))
    return found.withColumn("base", base).select(
        "doc_id", *(count_kind("base", kind).alias(f"n_{kind}") for kind in private_data.BASE_KINDS),
        F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of identical documents and the one of each that stays."""
    return exact_copies.group_copies(read_table(spark, tables, "documents"))


def toxic_severity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic each document is, by a model of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, read_table(spark, tables, "labels"))
    return toxicity.score_severity(docs, model).select(
        "doc_id", "severity", "toxic_chance", (F.col("toxic_chance") >= TOXIC_CHANCE).alias("toxic"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, tables, "documents"))


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the documents as token files and reads them back: where each document
    starts, how many ids it has, and their checksum."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article of each web page."""
    pages = read_table(spark, tables, "pages")
    text = page_text.extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return text.select("doc_id.page_id", "doc_id.url", "text", "n_chars")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which web pages to take by their address: the listed sites first, then all
    pages without unwanted words in host or path."""
    rules = [url_rules.site_rule(verdict, site) for site, verdict in SITES.items()]
    rules += [url_rules.word_rule("block", word) for word in url_rules.UNWANTED_WORDS]
    judged = url_rules.judge_urls(read_table(spark, tables, "pages"), rules)
    return judged.withColumn("rule", F.when(F.col("rule").isin(list(SITES)), F.col("rule")))


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word phrases."""
    return similar_documents.link_documents(read_table(spark, tables, "documents"))


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages that repeat in the corpus."""
    found = repeated_passages.find_repeated_passages(read_table(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256",
                        (removed > 0).alias("has_repeats"))
