"""Test approximate aggregates against exact results, and models against exact solutions and holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import moment
from tallyhouse.models.deliveries import expect_tips, score_low_ratings
from tallyhouse.models.forecast import forecast_orders
from tallyhouse.models.ratings import compute_adjusted_ratings
from tallyhouse.queries import analytics
from tallyhouse.queries.trial import read_exported_tables
from tallyhouse.tables import DM_ORDERS, FACTS
from tests.support.compare import collect_tuples
from tests.support.duck import run_reference_query
from tests.support.rows import make_df

CUTOFF = analytics.HOLDOUT_START


def load_timestamped_facts(data_dir):
    return (
        run_reference_query("dated_facts", data_dir)
        .to_pandas()
        .dropna(subset="delivery_ts")
    )


def collect_scores_by_key(scored_df):
    return {key: score for key, _, score in scored_df.collect()}


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    facts_pdf = load_timestamped_facts(data_dir)
    period_groups = [*facts_pdf.groupby("settlement_period"), ("all", facts_pdf)]
    for row, (period, group) in zip(
        collect_tuples(analytics.approx_period_reach(spark, data_dir)),
        period_groups,
        strict=True,
    ):
        assert row[:2] == (period, len(group))
        assert row[2:] == pytest.approx(
            (group.courier_id.nunique(), group.address.nunique()), rel=0.05
        )


def test_approx_quantiles_are_observed_amounts_within_half_percent_rank_error(
    spark, data_dir
):
    period_groups = (
        load_timestamped_facts(data_dir)
        .dropna(subset="order_sum")
        .groupby(["settlement_year", "settlement_month"])
    )
    for row, (period, group) in zip(
        collect_tuples(analytics.approx_order_quantiles(spark, data_dir)),
        period_groups,
        strict=True,
    ):
        amounts = sorted(group.order_sum)
        assert row[:3] == (*period, len(amounts))
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.005 * len(amounts) + 1
            )


@pytest.mark.parametrize("export", ["sample_dir", "unruly_dir"])
def test_adjusted_ratings_solve_normal_equations(spark, request, export):
    data_dir = request.getfixturevalue(export)
    facts_pdf = pd.read_parquet(FACTS.path_in(data_dir)).dropna(
        subset=["rating", "courier_id", "address"]
    )
    ratings = facts_pdf.rating.astype(float)
    courier_idx, courier_ids = pd.factorize(facts_pdf.courier_id, sort=True)
    address_idx = pd.factorize(facts_pdf.address)[0] + len(courier_ids)
    normal_matrix = 10 * np.eye(address_idx.max() + 1)
    rhs = np.zeros(address_idx.max() + 1)
    for row_idx in (courier_idx, address_idx):
        np.add.at(rhs, row_idx, ratings - ratings.mean())
        for col_idx in (courier_idx, address_idx):
            np.add.at(normal_matrix, (row_idx, col_idx), 1)
    adjusted_ratings = (
        ratings.mean() + np.linalg.solve(normal_matrix, rhs)[: len(courier_ids)]
    )
    expected = np.column_stack(
        [
            courier_ids,
            np.bincount(courier_idx),
            ratings.groupby(courier_idx).mean(),
            adjusted_ratings,
        ]
    )
    np.testing.assert_allclose(
        collect_tuples(analytics.adjusted_courier_ratings(spark, data_dir)),
        expected,
        rtol=0,
        atol=1e-9,
    )


def test_adjusted_ratings_raise_when_not_converged(spark, unruly_dir):
    with pytest.raises(ArithmeticError):
        compute_adjusted_ratings(FACTS.read(spark, unruly_dir), max_passes=1)


def test_low_rating_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_dir
):
    scored_pdf = analytics.low_rating_model(spark, large_dir).dropna().toPandas()
    num_positives = scored_pdf.is_low.sum()
    num_negatives = (~scored_pdf.is_low).sum()
    auc = (
        scored_pdf.low_probability.rank()[scored_pdf.is_low].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)
    assert auc >= 0.65
    assert scored_pdf.low_probability.mean() == pytest.approx(
        scored_pdf.is_low.mean(), abs=0.04
    )


def test_tip_model_beats_mean_baseline_on_holdout(spark, large_dir):
    mean_tip = (
        FACTS.read(spark, large_dir)
        .where(F.col("delivery_ts") < moment(CUTOFF))
        .agg(F.avg("tip_sum"))
        .first()[0]
    )
    rmse_exprs = (
        F.sqrt(F.avg((F.col("tip_sum") - prediction) ** 2))
        for prediction in (F.col("expected_tip"), mean_tip)
    )
    model_rmse, baseline_rmse = (
        analytics.tip_model(spark, large_dir).agg(*rmse_exprs).first()
    )
    assert model_rmse <= 0.94 * baseline_rmse


def test_forecast_beats_mean_baseline_on_holdout(spark, large_dir):
    train_df = DM_ORDERS.read(spark, large_dir).where(
        F.col("order_ts") < moment(CUTOFF)
    )
    order_count, first_order_ts = train_df.agg(F.count("*"), F.min("order_ts")).first()
    daily_mean = order_count / (CUTOFF.date() - first_order_ts.date()).days
    mae_exprs = (
        F.avg(F.abs(F.col("actual_orders") - prediction))
        for prediction in (F.col("forecast_orders"), daily_mean)
    )
    model_mae, baseline_mae = (
        analytics.daily_order_forecast(spark, large_dir).agg(*mae_exprs).first()
    )
    assert model_mae <= 0.6 * baseline_mae


@pytest.mark.parametrize(
    ("model", "label", "highest"),
    [(score_low_ratings, "rating", 1), (expect_tips, "tip_sum", 1e15)],
)
def test_scores_every_holdout_delivery_without_label_leakage(
    spark, unruly_dir, model, label, highest
):
    facts_df, orders_df = read_exported_tables(spark, unruly_dir, FACTS, DM_ORDERS)
    is_holdout = F.col("delivery_ts") >= moment(CUTOFF)
    relabeled_df = facts_df.withColumn(
        label, F.when(is_holdout, 1).otherwise(F.col(label))
    )
    scores, relabeled_scores = (
        collect_scores_by_key(model(df, orders_df, CUTOFF))
        for df in (facts_df, relabeled_df)
    )
    assert len(scores) == facts_df.where(is_holdout).count() > 0
    assert all(0 <= score <= highest for score in scores.values())
    assert relabeled_scores == pytest.approx(scores, rel=1e-4)


@pytest.mark.parametrize(
    ("model", "guess"), [(score_low_ratings, 0.5), (expect_tips, 0.0)]
)
def test_model_without_training_data_predicts_constant_default(
    spark, unruly_dir, model, guess
):
    scored_df = model(
        *read_exported_tables(spark, unruly_dir, FACTS, DM_ORDERS), datetime(1970, 1, 1)
    )
    assert set(collect_scores_by_key(scored_df).values()) == {guess}


def test_forecast_extrapolates_weekly_trend_and_ignores_data_after_cutoff(spark):
    sundays = [
        datetime(2024, 4, 7, 12) + timedelta(weeks=week)
        for week in range(9)
        for _ in range(week + 1)
    ]
    timestamps = [*sundays, None, *[datetime(2024, 6, 8)] * 50]
    orders_df = make_df(
        spark,
        DM_ORDERS,
        [
            (order_id, f"o{order_id}", order_ts)
            for order_id, order_ts in enumerate(timestamps)
        ],
    )
    assert collect_tuples(forecast_orders(orders_df, date(2024, 6, 8), days=2)) == [
        (date(2024, 6, 8), 50, 0),
        (date(2024, 6, 9), 0, pytest.approx(10)),
    ]


@pytest.mark.parametrize(
    ("sundays", "least", "most"),
    [
        ([30], 30, 30),
        ([20, 30, 40], 50, 50),
        ([10, 20, 30, 40], 50, 50),
        ([20, 45, 25], 30, 31),
    ],
)
def test_short_history_forecast_keeps_clear_trend_and_damps_noisy_trend(
    spark, sundays, least, most
):
    timestamps = [
        datetime(2024, 6, 2) - timedelta(weeks=weeks_ago)
        for weeks_ago, count in enumerate(sundays[::-1])
        for _ in range(count)
    ]
    orders_df = make_df(
        spark,
        DM_ORDERS,
        [
            (order_id, f"o{order_id}", order_ts)
            for order_id, order_ts in enumerate(timestamps)
        ],
    )
    assert (
        least
        <= round(
            forecast_orders(orders_df, date(2024, 6, 9), days=1)
            .first()
            .forecast_orders,
            3,
        )
        <= most
    )


def test_low_rating_probability_increases_with_delivery_duration(spark, sample_dir):
    delivery_ts = datetime(2024, 6, 20)
    durations = [20, 170, 300]
    facts_df, orders_df = read_exported_tables(spark, sample_dir, FACTS, DM_ORDERS)
    extra_facts_df = make_df(
        spark,
        FACTS,
        [
            (-minutes, f"took {minutes}", -minutes, None, delivery_ts)
            for minutes in durations
        ],
    )
    extra_orders_df = make_df(
        spark,
        DM_ORDERS,
        [
            (-minutes, "x", delivery_ts - timedelta(minutes=minutes))
            for minutes in durations
        ],
    )
    input_dfs = (
        base_df.unionByName(extra_df, allowMissingColumns=True)
        for base_df, extra_df in (
            (facts_df, extra_facts_df),
            (orders_df, extra_orders_df),
        )
    )
    scores = collect_scores_by_key(score_low_ratings(*input_dfs, CUTOFF))
    assert scores["took 20"] < scores["took 170"] < scores["took 300"]


def test_models_handle_empty_tables(spark, empty_dir):
    for query in (
        analytics.adjusted_courier_ratings,
        analytics.low_rating_model,
        analytics.tip_model,
    ):
        assert query(spark, empty_dir).isEmpty()
    assert (
        collect_tuples(
            analytics.daily_order_forecast(spark, empty_dir),
            "actual_orders",
            "forecast_orders",
        )
        == [(0, 0)] * 30
    )
