"""Predefined queries for the corpus operators, each taking ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per table. Each query applies its operator to a full table and reports
sizes and digests instead of the operator's output text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_benchmark_matches
from tallyhouse.llm.language import identify_languages, train_dictionaries
from tallyhouse.llm.lines import dedup_lines
from tallyhouse.llm.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.secret_examples import generate_labelled_examples
from tallyhouse.llm.secret_scan import CRF_KIND, scan_secrets, train_tagger
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.llm.tokens import tokenize_documents
from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.runtime import new_scratch_path

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes covered by duplicate 400-byte substrings, and a digest of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with the number of lines and runs removed."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        "bigint(n_removed) AS n_removed",
        "bigint(size(runs)) AS n_runs",
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the number of matched items and the minimum edit distance."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.min("edits").alias("least_edits")
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "least_edits",
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in the shared scratch directory, then read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of every document piece after packing into 2048-token sequences."""
    return build_packing_report(read_table(spark, data_dir, "documents"))


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on two thirds of them and holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter(f"NOT ({HOLDOUT_CONDITION})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "rejected"
    )
