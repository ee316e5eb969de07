"""Table constraint checks, implemented as queries that return violations because Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import prefilter_by_keys, union_all


@dataclass(frozen=True)
class Rule:
    """A SQL condition on one column. As with a SQL CHECK constraint, a null result passes."""

    column: str
    name: str
    condition: str

    @property
    def broken(self) -> str:
        """SQL predicate that is true if a row violates the rule, and false otherwise."""
        return f"(({self.condition}) IS FALSE)"


def not_null(column: str) -> Rule:
    """Return a rule requiring the column to be non-null."""
    return Rule(column, "not_null", f"{column} IS NOT NULL")


def in_range(column: str, low: int, high: int | None = None) -> Rule:
    """Return a rule requiring the column to be within inclusive bounds. The upper bound is optional."""
    return Rule(
        column,
        "range",
        f"{column} >= {low}" if high is None else f"{column} BETWEEN {low} AND {high}",
    )


def all_rules_pass(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every rule."""
    return F.expr(f"NOT ({' OR '.join(rule.broken for rule in rules)})")


def find_rule_violations(
    df: DataFrame, key_columns: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per violation with ``key_columns``, ``column_name``, ``rule_name`` and a string ``bad_value``."""
    stack_args = ", ".join(
        f"{rule.broken}, '{rule.column}', '{rule.name}', string({rule.column})"
        for rule in rules
    )
    return (
        df.filter(~all_rules_pass(rules))
        .selectExpr(
            *key_columns,
            f"stack({len(rules)}, {stack_args}) AS (broken, column_name, rule_name, bad_value)",
        )
        .filter("broken")
        .drop("broken")
    )


def find_key_violations(
    df: DataFrame, unique_columns: Sequence[str], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``column_name``, ``rule_name``, ``bad_value`` and ``row_count`` for a batch's key constraint violations.

    Non-null values must be unique in each of ``unique_columns``. The first is the primary key and must also be
    non-null. ``dimensions`` maps each foreign key column to the dimension table whose ids it must reference.
    """
    stack_args = ", ".join(f"'{column}', string({column})" for column in unique_columns)
    unique_key_violations = (
        df.selectExpr(
            f"stack({len(unique_columns)}, {stack_args}) AS (column_name, bad_value)"
        )
        .groupBy("column_name", "bad_value")
        .agg(F.expr("count(*) AS row_count"))
        .filter(
            f"if(bad_value IS NULL, column_name = '{unique_columns[0]}', row_count > 1)"
        )
        .selectExpr(
            "column_name",
            "nvl2(bad_value, 'unique', 'not_null') AS rule_name",
            "bad_value",
            "row_count",
        )
    )
    return union_all(
        [
            unique_key_violations,
            *(
                _find_orphaned_ids(df, column, dimension)
                for column, dimension in dimensions.items()
            ),
        ]
    )


def _find_orphaned_ids(df: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Return foreign keys missing from the dimension. Aggregates by id first so hot keys do not skew the join."""
    foreign_keys = df.filter(f"{column} IS NOT NULL").selectExpr(f"{column} AS id")
    return (
        foreign_keys.groupBy("id")
        .agg(F.expr("count(*) AS row_count"))
        .join(prefilter_by_keys(dimension, foreign_keys, "id"), "id", "left_anti")
        .selectExpr(
            f"'{column}' AS column_name",
            "'foreign_key' AS rule_name",
            "string(id) AS bad_value",
            "row_count",
        )
    )
