"""Helpers for building and reading small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "row",
    "salt",
    "count",
    "start",
    "end",
    "spans",
    "runs",
    "lines",
    "kept",
    "label",
    "length",
    "score",
)


def make_documents_df(spark, rows, num_partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, adding all ``CLASHING_COLUMNS``."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(pairs), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def words(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
