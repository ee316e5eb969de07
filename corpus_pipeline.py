"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every
stage except the last preserves its input columns, so stages can be run, persisted or skipped independently. All
stages accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.language import drop_unidentified, train_dictionaries
from tallyhouse.llm.lines import drop_repeated_lines
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import HOLDOUT_CONDITION, build_packing_report, read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an unidentified language, no letters or no text. The ``lang`` label is left unchanged."""
    return drop_unidentified(
        docs, train_dictionaries(docs.filter(f"NOT ({HOLDOUT_CONDITION})"))
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left empty and rows with a null id are dropped. Only one row is kept per id.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. An empty benchmark drops nothing."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. An empty text counts as one single-token chunk."""
    return build_packing_report(docs)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
