"""Fit one univariate logistic regression per group, in parallel, using Newton's method."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    log1p,
    try_divide,
    when,
)

from roomnights.operators.keyed import join_dimension_null_safe
from roomnights.session import checkpointed

MAX_PASSES = 200
# A group has converged when a step would change its fitted log-odds by less than roughly this amount.
_TOLERANCE = 1e-10


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic(observations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate the maximum-likelihood ``intercept``, ``slope`` and the slope's ``std_error`` for each group.

    Each row of ``observations`` counts the ``successes`` and ``failures`` at ``x``. Groups whose outcomes do not
    overlap in ``x`` (separation) have no finite estimate and are omitted. Each iteration is one aggregation over the
    unconverged groups, so large groups are distributed across the cluster. A step that lowers the likelihood is halved.
    """
    x = col("x")
    successes = col("successes")
    failures = col("failures")
    success_x = when(successes > 0, x)
    failure_x = when(failures > 0, x)
    group_stats = observations.groupBy(*group_cols).agg(
        (
            (F.max(success_x) > F.min(failure_x))
            & (F.max(failure_x) > F.min(success_x))
        ).alias("overlap"),
        ln(try_divide(F.sum(successes), F.sum(failures))).alias("level"),
        avg(x).alias("centre"),
    )
    # Log-odds are level + slope * (x - centre); ``rise`` and ``turn`` are the proposed updates to level and slope.
    initial_state = {
        "slope": 0.0,
        "rise": 0.0,
        "turn": 0.0,
        "std_error": 0.0,
        "likelihood": float("-inf"),
        "done": False,
    }
    models = (
        group_stats.filter("overlap")
        .drop("overlap")
        .withColumns({name: lit(value) for name, value in initial_state.items()})
    )
    for _ in range(MAX_PASSES):
        models = checkpointed(models)
        unconverged = models.filter(~col("done"))
        if unconverged.isEmpty():
            intercept = col("level") - col("slope") * col("centre")
            return models.select(
                *group_cols, intercept.alias("intercept"), "slope", "std_error"
            )
        models = models.filter("done").unionByName(
            _apply_newton_step(
                _evaluate_step(observations, unconverged, group_cols), group_cols
            )
        )
    raise ArithmeticError(f"The regressions did not converge in {MAX_PASSES} passes.")


def _evaluate_step(
    observations: DataFrame, models: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each model's log-likelihood, gradient and Fisher information after its proposed step."""
    successes = col("successes")
    failures = col("failures")
    centred_x = col("x") - col("centre")
    log_odds = col("level") + col("rise") + (col("slope") + col("turn")) * centred_x
    p_success = logistic(log_odds)
    p_failure = logistic(-log_odds)
    residual = successes * p_failure - failures * p_success
    weight = (successes + failures) * p_success * p_failure
    log_likelihood = (
        successes * least(log_odds, lit(0.0))
        - failures * greatest(log_odds, lit(0.0))
        - (successes + failures) * log1p(exp(-F.abs(log_odds)))
    )
    return (
        join_dimension_null_safe(observations, models, group_cols)
        .groupBy(*models.columns)
        .agg(
            F.sum(log_likelihood).alias("new_likelihood"),
            F.sum(residual).alias("residual"),
            F.sum(residual * centred_x).alias("residual_x"),
            F.sum(weight).alias("weight"),
            F.sum(weight * centred_x).alias("weight_x"),
            F.sum(weight * centred_x * centred_x).alias("weight_xx"),
        )
    )


def _apply_newton_step(step_stats: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Accept or halve each step. Centring ``x`` on its weighted mean makes the information matrix diagonal."""
    centre_shift = try_divide("weight_x", "weight")
    slope_information = col("weight_xx") - centre_shift * col("weight_x")
    slope = col("slope") + col("turn")
    level_step = try_divide("residual", "weight")
    slope_step = try_divide(
        col("residual_x") - centre_shift * col("residual"), slope_information
    )
    accepted = {
        "level": col("level") + col("rise") + slope * centre_shift,
        "centre": col("centre") + centre_shift,
        "slope": slope,
        "rise": level_step,
        "turn": slope_step,
        "std_error": F.pow(slope_information, -0.5),
        "likelihood": col("new_likelihood"),
        "done": level_step * level_step * col("weight")
        + slope_step * slope_step * slope_information
        < _TOLERANCE**2 * greatest("weight", lit(1.0)),
    }
    halved = {
        name: col(name) / 2 if name in ("rise", "turn") else col(name)
        for name in accepted
    }
    improved = (col("new_likelihood") >= col("likelihood") * (1 + 1e-10)) & (
        slope_information > 0
    )
    return step_stats.select(
        *group_cols,
        *(
            when(improved, accepted[name]).otherwise(halved[name]).alias(name)
            for name in accepted
        ),
    )
