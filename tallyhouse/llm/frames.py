"""DataFrame utilities shared by the corpus operators: deduplication, materialization, sampling and salted joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize_to_parquet

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# One salt per bit of a long, so a set of salts fits in a bitmask.
NUM_SALTS = 64


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``id_col`` and deduplicate the rest, keeping the row with the greatest ``text_col`` per ID.

    Checks for duplicates first, to avoid shuffling the texts when the IDs are already unique.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return non_null_df
    sort_key = F.struct(text_col, F.struct("*").cast("string"))
    return (
        non_null_df.groupBy(id_col)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def select_valid_texts(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with one row per non-null ID, replacing null texts with empty strings."""
    return deduplicate_by_id(
        docs_df.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, cleaning up its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_to_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_sample(df: DataFrame, max_rows: int, *select_exprs: str) -> DataFrame:
    """Return up to ``max_rows`` distinct rows, sampled by hash so that the result is independent of partitioning.

    ``select_exprs`` are SQL expressions for the output columns, which should have a bounded width. About twice
    ``max_rows`` rows are shuffled.
    """
    modulus = max(1, df.count() // (2 * max_rows))
    sampled_df = (
        df.filter(F.xxhash64(*df.columns) % modulus == 0)
        .selectExpr(*select_exprs)
        .distinct()
    )
    return sampled_df.orderBy(F.xxhash64(*sampled_df.columns)).limit(max_rows)


def add_salt(df: DataFrame, *salt_by: str) -> DataFrame:
    """Add a ``salt`` column, which :func:`join_salted_aggregates` uses to spread a hot key's rows across tasks."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_by), F.lit(NUM_SALTS)).cast("int")
    )


def aggregate_salted(
    salted_df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the output of :func:`add_salt`, adding ``salts``, a bitmask of the salts present in each group."""
    return salted_df.groupBy(*key_cols).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, salt)) AS salts")
    )


def join_salted_aggregates(
    salted_df: DataFrame,
    aggregates_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join the output of :func:`add_salt` with that of :func:`aggregate_salted`, on the key columns and salt.

    Each aggregate row is replicated only for the salts in use, so replicas never outnumber the input rows and no
    sampling is needed to detect hot keys. Adaptive query execution splits skewed partitions further if necessary.
    """
    lowest_salt_sql = "bit_count(salts ^ (salts - 1)) - 1"
    used_salts_sql = (
        f"filter(sequence(0, {NUM_SALTS - 1}), salt -> bit_get(salts, salt) = 1)"
    )
    explode_salts_sql = f"explode(if(salts > 0 AND bit_count(salts) = 1, array({lowest_salt_sql}), {used_salts_sql}))"
    return salted_df.join(
        aggregates_df.withColumn("salt", F.expr(explode_salts_sql)).drop("salts"),
        [*key_cols, "salt"],
        how,
    ).drop("salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str = "doc_id"
) -> DataFrame:
    """Left-join ``df``, which may be skewed on ``join_key``, with a lookup table that has one row per key."""
    salted_df = add_salt(df, salt_by)
    return join_salted_aggregates(
        salted_df,
        aggregate_salted(salted_df, [join_key]).join(lookup_df, join_key),
        [join_key],
        "left",
    )


def partition_and_sort_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition and sort by ``key_col`` so that each key's rows are contiguous, for ``arrays.rebatch_by_group``."""
    return df.repartition(key_col).sortWithinPartitions(key_col)
