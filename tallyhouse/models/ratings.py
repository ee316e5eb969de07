"""Courier ratings adjusted for customer rating bias.

A rating is modelled as the global mean plus a courier effect plus an address effect, fitted by
ridge regression. Given the courier effects, each address effect has a closed form. Substituting it
leaves a sparse, positive definite system with one unknown per courier, which the conjugate gradient
method solves in a few iterations. All vectors remain DataFrames; only scalars are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys, aggregate_for_skew_join
from tallyhouse.runtime import run_concurrently, materialize_to_parquet


def compute_adjusted_ratings(
    facts: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-9,
    max_passes: int = 500,
) -> DataFrame:
    """Return each courier's ``ratings``, ``raw_mean`` and ``adjusted_rating``.

    The adjusted ratings are within ``tolerance`` of the exact solution. Raises ``ArithmeticError`` if
    the solver does not converge within ``max_passes`` iterations.
    """
    pairs = _aggregate_rating_pairs(facts, penalty)
    global_mean = pairs.selectExpr("coalesce(sum(points) / sum(ratings), 0)").first()[0]
    shared_address_pairs, equations = run_concurrently(
        facts.sparkSession,
        lambda: materialize_to_parquet(
            pairs.filter("ratings < address_ratings").select(
                "courier_id", "address_id", "ratings", "pull"
            )
        ),
        lambda: materialize_to_parquet(
            _build_courier_equations(pairs, global_mean, penalty)
        ),
    )
    effects = _solve_conjugate_gradient(
        equations, shared_address_pairs, tolerance, max_passes
    )
    return equations.join(effects, "courier_id").select(
        "courier_id",
        "ratings",
        "raw_mean",
        (F.col("effect") + global_mean).alias("adjusted_rating"),
    )


def _aggregate_rating_pairs(facts: DataFrame, penalty: float) -> DataFrame:
    """Aggregate ratings by courier and address. ``pull`` is the pair's weight in the address effect.

    Each address is replaced by its minimum fact id as a surrogate key, so iterations do not shuffle address strings.
    """
    rated = facts.dropna(subset=["rating", "courier_id", "address"])
    pairs = rated.groupBy("courier_id", "address").agg(
        F.count("*").alias("ratings"),
        F.expr("sum(double(rating)) AS points"),
        F.min("id").alias("first_id"),
    )
    address_totals = aggregate_for_skew_join(
        pairs,
        ["address"],
        F.min("first_id").alias("address_id"),
        F.sum("ratings").alias("address_ratings"),
        F.sum("points").alias("address_points"),
    )
    pair_weight = F.col("ratings") / (F.col("address_ratings") + penalty)
    joined = HotKeys.of(rated, "address").join(
        pairs, address_totals, spread_by="courier_id"
    )
    return materialize_to_parquet(
        joined.withColumn("pull", pair_weight).drop("address", "first_id")
    )


def _build_courier_equations(
    pairs: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    """Build each courier's row of the linear system.

    ``target`` is the right-hand side, ``diagonal`` the diagonal entry and ``margin`` the row sum.
    ``own`` is the diagonal entry before subtracting the terms for addresses shared with other couriers.
    """
    rating_count = F.col("ratings")
    pair_weight = F.col("pull")
    pair_residual = F.col("points") - rating_count * global_mean
    address_residual = F.col("address_points") - F.col("address_ratings") * global_mean
    unshared_weight = F.when(
        rating_count == F.col("address_ratings"), pair_weight
    ).otherwise(0.0)
    return pairs.groupBy("courier_id").agg(
        F.sum(rating_count).alias("ratings"),
        (F.sum("points") / F.sum(rating_count)).alias("raw_mean"),
        F.sum(pair_residual - pair_weight * address_residual).alias("target"),
        (F.sum(rating_count * (1 - pair_weight)) + penalty).alias("diagonal"),
        (F.sum(rating_count * (1 - unshared_weight)) + penalty).alias("own"),
        ((F.sum(pair_weight) + 1) * penalty).alias("margin"),
    )


def _solve_conjugate_gradient(
    equations: DataFrame,
    shared_address_pairs: DataFrame,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Solve for each courier's ``effect`` using conjugate gradient with a Jacobi (diagonal) preconditioner.

    The matrix is diagonally dominant with non-positive off-diagonal entries, so the maximum
    ``|residual| / margin`` bounds the error of every effect.
    """
    initial_exprs = (
        "0D AS effect",
        "target AS residual",
        "target / diagonal AS direction",
    )
    state = equations.selectExpr(
        "courier_id", "diagonal", "own", "margin", *initial_exprs
    )
    hot_keys = HotKeys.of_each(shared_address_pairs, "courier_id", "address_id")
    for _ in range(max_passes):
        state = materialize_to_parquet(
            _add_matvec_product(state, shared_address_pairs, hot_keys)
        )
        error_bound, residual_sq_norm, curvature, cross_term, matvec_sq_norm = (
            state.selectExpr(
                "coalesce(max(abs(residual) / margin), 0)",
                "sum(residual * residual / diagonal)",
                "sum(direction * image)",
                "sum(residual * image / diagonal)",
                "sum(image * image / diagonal)",
            ).first()
        )
        if error_bound <= tolerance:
            return state.select("courier_id", "effect")
        step_size = residual_sq_norm / curvature
        next_residual_sq_norm = (
            residual_sq_norm
            - 2 * step_size * cross_term
            + step_size * step_size * matvec_sq_norm
        )
        residual = F.col("residual") - F.col("image") * step_size
        state = state.withColumns(
            {
                "effect": F.col("effect") + F.col("direction") * step_size,
                "residual": residual,
                "direction": residual / F.col("diagonal")
                + F.col("direction") * (next_residual_sq_norm / residual_sq_norm),
            }
        )
    raise ArithmeticError(f"The courier effects did not settle in {max_passes} passes.")


def _add_matvec_product(
    state: DataFrame, shared_address_pairs: DataFrame, hot_keys: dict[str, HotKeys]
) -> DataFrame:
    """Set ``image`` to the system matrix times ``direction``, aggregating by address and then by courier."""
    with_directions = hot_keys["courier_id"].join(
        shared_address_pairs,
        state.select("courier_id", "direction"),
        spread_by="address_id",
    )
    address_sums = aggregate_for_skew_join(
        with_directions, ["address_id"], F.expr("sum(ratings * direction) AS load")
    )
    with_address_sums = hot_keys["address_id"].join(
        shared_address_pairs, address_sums, spread_by="courier_id"
    )
    courier_sums = with_address_sums.groupBy("courier_id").agg(
        F.expr("sum(pull * load) AS echo")
    )
    matvec_product = F.expr("own * direction - coalesce(echo, 0)")
    return (
        state.join(courier_sums, "courier_id", "left")
        .withColumn("image", matvec_product)
        .drop("echo")
    )
