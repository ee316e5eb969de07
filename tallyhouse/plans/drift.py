"""Handle format drift: quarantine unparseable deliveries and replay them once their format is supported."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rewrites import KNOWN_REWRITES, Rewrite
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.payloads import (
    DELIVERY_FIELDS,
    VALID_PAYLOAD_CONDITION,
    add_delivery_columns,
    add_json_fields,
)
from tallyhouse.plans.corrections import append_deliveries
from tallyhouse.plans.detail import (
    DEFAULT_FACT_OPTIONS,
    FactOptions,
    quarantine,
    parse_staged_deliveries,
)
from tallyhouse.runtime import checkpoint, run_concurrently
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import ACCEPTED_DELIVERIES, PAYLOAD_QUARANTINE, STG_DELIVERIES


def validate_deliveries(staging: Layer, detail: Layer) -> None:
    """Parse staged deliveries, write the valid ones to the accepted table, and quarantine the rest with a reason."""
    parsed = checkpoint(parse_staged_deliveries(staging.read(STG_DELIVERIES)))
    run_concurrently(
        detail.spark,
        lambda: detail.replace(
            ACCEPTED_DELIVERIES, parsed.filter(VALID_PAYLOAD_CONDITION)
        ),
        lambda: quarantine(detail, {STG_DELIVERIES: parsed}),
    )
    detail.publish()


def reparse_quarantined(
    quarantined: DataFrame, rewrites: Mapping[str, Sequence[Rewrite]] = KNOWN_REWRITES
) -> DataFrame:
    """Reparse quarantined deliveries after applying the rewrites for each field that failed to parse.

    Fields that parsed successfully are left unchanged. ``drifted_fields`` preserves the original ``bad_fields``.
    """
    rows = quarantined.selectExpr(
        "object_id", "object_value", "bad_fields AS drifted_fields"
    )
    fields = F.col("fields")
    for name, field_rewrites in rewrites.items():
        original = rewritten = F.col(f"fields.{name}")
        for rewrite in field_rewrites:
            rewritten = rewrite(rewritten)
        is_drifted = F.array_contains(F.split("drifted_fields", ","), name)
        fields = fields.withField(
            name, F.when(is_drifted, rewritten).otherwise(original)
        )
    parsed = add_json_fields(rows, "object_value", DELIVERY_FIELDS).drop("object_value")
    return add_delivery_columns(parsed.withColumn("fields", fields))


def replay_quarantine(
    staging: Layer,
    detail: Layer,
    rewrites: Mapping[str, Sequence[Rewrite]] = KNOWN_REWRITES,
    options: FactOptions = DEFAULT_FACT_OPTIONS,
) -> DataFrame:
    """Load the quarantined deliveries that are valid after ``rewrites``, and return the outcome of each replayed row.

    Payloads that the source has since superseded are left to the regular load. ``outcome`` is
    ``loaded``, ``already_loaded``, ``undelivered`` or ``still_unsound``.
    """
    quarantined = detail.read(PAYLOAD_QUARANTINE).filter(
        F.col("table_name") == STG_DELIVERIES.name
    )
    staged = prefilter_by_keys(
        staging.read(STG_DELIVERIES), quarantined, "id"
    ).selectExpr("id AS staged_id", "object_value AS staged")
    current = quarantined.join(
        staged, F.expr("id = staged_id AND object_value <=> staged"), "left_semi"
    )
    reparsed = checkpoint(reparse_quarantined(current, rewrites))
    loaded = append_deliveries(
        reparsed.filter(f"{VALID_PAYLOAD_CONDITION} AND delivery_ts IS NOT NULL"),
        detail,
        options,
    )
    detail.publish()
    outcome_expr = f"""CASE
        WHEN NOT ({VALID_PAYLOAD_CONDITION}) THEN 'still_unsound'
        WHEN delivery_ts IS NULL THEN 'undelivered'
        WHEN fact_id IS NULL THEN 'already_loaded'
        ELSE 'loaded' END AS outcome"""
    new_facts = loaded.selectExpr(
        "delivery_key AS object_id", "id AS fact_id", "courier_id"
    )
    return reparsed.join(new_facts, "object_id", "left").selectExpr("*", outcome_expr)
