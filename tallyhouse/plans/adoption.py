"""Import existing staging and detail tables after validating their key constraints.

Every load relies on unique ids and business keys, and Parquet enforces neither. An export is therefore imported only
if it has no primary or unique key violations. Foreign key violations are reported, but the loads tolerate them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import is_broadcastable, union_all
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.peaks import HighWaterMarks
from tallyhouse.runtime import checkpoint, map_concurrently, materialize_to_parquet
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import (
    ADOPTION,
    BROKEN_KEYS,
    BUSINESS_KEYS,
    DETAIL,
    DETAIL_STATE_TABLES,
    FACTS,
    FOREIGN_KEYS,
    STAGING,
    STAGING_STATE_TABLES,
    Table,
)


class KeyConstraint(NamedTuple):
    """A ``primary``, ``unique`` or ``foreign`` key on one column. A foreign key references the ids of ``target``."""

    table: Table
    column: str
    name: str
    target: Table | None = None


ADOPTED_TABLES = (*STAGING_STATE_TABLES, *DETAIL_STATE_TABLES)
KEY_CONSTRAINTS = (
    *(KeyConstraint(table, "id", "primary") for table in ADOPTED_TABLES),
    *(
        KeyConstraint(table, column, "unique")
        for table, column in BUSINESS_KEYS.items()
    ),
    *(
        KeyConstraint(FACTS, column, "foreign", target)
        for target, column in FOREIGN_KEYS.items()
    ),
)
_IS_NULL_CONDITION = "value.number IS NULL AND value.text IS NULL"


@dataclass(frozen=True)
class AdoptionResult:
    """Whether the tables were imported, and a report with one row of metrics for each of the ``KEY_CONSTRAINTS``."""

    adopted: bool
    report: DataFrame


def adopt(warehouse: Warehouse, data_dir: str) -> AdoptionResult:
    """Validate the keys of the tables exported to ``data_dir`` and, if they pass, bootstrap the warehouse from them.

    The tables are read in place and never modified; tables already in the warehouse are left unchanged. Violating rows
    are always written to ``BROKEN_KEYS``, but a rejected export publishes nothing to the staging or detail layers.
    """
    keys = union_all(
        _explode_key_values(table.read(warehouse.spark, data_dir), table)
        for table in ADOPTED_TABLES
    )
    key_checks = materialize_to_parquet(_check_key_constraints(keys))
    report = checkpoint(_summarize_key_checks(key_checks))
    adopted = report.filter("rule_name <> 'foreign' AND broken_rows > 0").isEmpty()

    invalid_keys = key_checks.filter("broken").select("rule_no", "value")
    if is_broadcastable(invalid_keys):
        violations = keys.join(F.broadcast(invalid_keys), ["rule_no", "value"])
    else:
        violations = HotKeys.of(keys, "rule_no", "value").join(
            keys, invalid_keys, spread_by="id, business_key"
        )
    adoption_layer = warehouse.open(ADOPTION)
    bad_value = F.coalesce("value.text", F.col("value.number").cast("string"))
    adoption_layer.replace(
        BROKEN_KEYS, _with_rule_names(violations).withColumn("bad_value", bad_value)
    )
    adoption_layer.publish()
    if adopted:
        _import_tables(warehouse, data_dir)
    return AdoptionResult(adopted, report.withColumn("adopted", F.lit(adopted)))


def _import_tables(warehouse: Warehouse, data_dir: str) -> None:
    layers = {name: warehouse.open(name) for name in (DETAIL, STAGING)}
    for table in ADOPTED_TABLES:
        layers[table.layer].create(table, table.path_in(data_dir))
    map_concurrently(
        warehouse.spark,
        BUSINESS_KEYS,
        lambda table: HighWaterMarks.of(layers[table.layer], table).note(),
    )
    for layer in layers.values():
        layer.publish()


def _explode_key_values(df: DataFrame, table: Table) -> DataFrame:
    """Emit each row once per constraint on its table. ``value`` is a struct so that joins on it are null-safe."""

    def build_value_expr(rule: KeyConstraint) -> str:
        number, text = (
            ("NULL", rule.column) if rule.name == "unique" else (rule.column, "NULL")
        )
        return f"named_struct('number', bigint({number}), 'text', string({text}))"

    pairs = [
        f"{rule_no}, {build_value_expr(rule)}"
        for rule_no, rule in enumerate(KEY_CONSTRAINTS)
        if rule.table is table
    ]
    business_key = f"{BUSINESS_KEYS.get(table, 'workflow_key')} AS business_key"
    return df.selectExpr(
        "id",
        business_key,
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (rule_no, value)",
    )


def _check_key_constraints(keys: DataFrame) -> DataFrame:
    """Count the rows per constraint and distinct value as ``copies``, and flag violations as ``broken``.

    Foreign key values are grouped with the primary key they reference, which avoids a lookup join.
    """
    # Primary keys come first in KEY_CONSTRAINTS, in table order. At most one foreign key references each.
    owner_rule_nos = [
        ADOPTED_TABLES.index(rule.target) if rule.target else rule_no
        for rule_no, rule in enumerate(KEY_CONSTRAINTS)
    ]
    keys_with_owner = keys.select(
        "rule_no", "value", F.lit(owner_rule_nos)[F.col("rule_no")].alias("owner_no")
    )
    counts = HotKeys.of(keys_with_owner, "owner_no", "value").aggregate(
        keys_with_owner,
        F.expr("count_if(rule_no = owner_no) AS holders"),
        F.expr("count_if(rule_no <> owner_no) AS links"),
        F.expr("max(rule_no) AS link_no"),
    )
    unique_check = f"owner_no, holders, if({_IS_NULL_CONDITION}, owner_no < {len(ADOPTED_TABLES)}, holders > 1)"
    foreign_key_check = "link_no, links, value.number IS NOT NULL AND holders = 0"
    return counts.selectExpr(
        "value",
        f"stack(2, {unique_check}, {foreign_key_check}) AS (rule_no, copies, broken)",
    ).filter("copies > 0")


def _summarize_key_checks(key_checks: DataFrame) -> DataFrame:
    rule_numbers = key_checks.sparkSession.range(
        0, len(KEY_CONSTRAINTS), numPartitions=1
    )
    all_rules = rule_numbers.selectExpr("int(id) AS rule_no", "0L AS copies")
    return _with_rule_names(
        key_checks.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_no")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr(f"sum(if({_IS_NULL_CONDITION}, copies, 0)) AS null_rows"),
            F.expr(f"count_if(NOT ({_IS_NULL_CONDITION})) AS distinct_values"),
            F.expr("sum(if(broken, copies, 0)) AS broken_rows"),
            F.expr("max(value.number) AS greatest_id"),
        )
    )


def _with_rule_names(df: DataFrame) -> DataFrame:
    names = zip(
        *((rule.table.name, rule.column, rule.name) for rule in KEY_CONSTRAINTS),
        strict=True,
    )
    name_lookups = zip(("table_name", "column_name", "rule_name"), names, strict=True)
    return df.select(
        *(
            F.lit(list(values))[F.col("rule_no")].alias(column)
            for column, values in name_lookups
        ),
        "*",
    ).drop("rule_no")
