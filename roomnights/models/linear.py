"""Ridge regression whose fitted terms are plain column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from roomnights.operators.keyed import join_dimension_null_safe
from roomnights.session import cached

# Regularisation strength: estimates are shrunk towards zero as if by this many zero-effect pseudo-observations.
PRIOR_ROWS = 5.0


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: the label mean and an additive term per feature."""

    mean: float
    terms: Mapping[str, Column]

    def effect(self, names: Iterable[str] | None = None) -> Column:
        """Return the total contribution of the named features (all by default), relative to the mean."""
        return sum(
            (self.terms[name] for name in (self.terms if names is None else names)),
            lit(0.0),
        )


def fit_linear(rows: DataFrame, features: Mapping[str, Column]) -> LinearFit:
    """Regress the ``label`` column on ``features``, weighted by ``weight`` and ignoring unlabelled rows.

    Null feature values are imputed with the mean and so have no effect; other values are clipped to the
    training range. If the label or all features are constant, every term is zero.
    """
    train_df = rows.filter(col("label").isNotNull()).select(
        "label",
        "weight",
        *(value.cast("double").alias(name) for name, value in features.items()),
    )
    with cached(train_df):
        stats = train_df.agg(
            count("*").alias("n_rows"), *map(_summary_stats, ("label", *features))
        ).first()
        non_constant_cols = [
            name for name in features if stats[name].low != stats[name].high
        ]
        terms = dict.fromkeys(features, lit(0.0))
        if non_constant_cols and stats.label.low != stats.label.high:
            centred_df = train_df.withColumns(
                {
                    name: _clip_and_centre(col(name), stats[name])
                    for name in non_constant_cols
                }
            )
            # MLlib divides the penalty by the label's standard deviation; cancel that and make it relative to the row count.
            penalty = stats.label.deviation * PRIOR_ROWS / stats.n_rows
            regression = LinearRegression(
                weightCol="weight", regParam=penalty, solver="normal"
            )
            model = regression.fit(
                VectorAssembler(
                    inputCols=non_constant_cols, outputCol="features"
                ).transform(centred_df)
            )
            for name, coefficient in zip(non_constant_cols, model.coefficients):
                terms[name] = float(coefficient) * _clip_and_centre(
                    features[name].cast("double"), stats[name]
                )
    return LinearFit(stats.label.mean or 0.0, terms)


def with_group_effect(rows: DataFrame, group: str) -> DataFrame:
    """Add ``<group>_effect``: the group's mean ``label`` minus the global mean, shrunk towards zero for small groups.

    This target-encodes a categorical column of any cardinality as a single numeric feature.
    """
    labelled_df = rows.filter(col("label").isNotNull())
    weighted_residual = (
        col("label") - labelled_df.agg(_weighted_mean("label")).scalar()
    ) * col("weight")
    effects = (
        labelled_df.withColumn("excess", weighted_residual)
        .groupBy(group)
        .agg(
            (F.sum("excess") / (F.sum("weight") + PRIOR_ROWS)).alias(f"{group}_effect")
        )
    )
    return join_dimension_null_safe(rows, effects, [group], "left")


def _weighted_mean(name: str) -> Column:
    return try_divide(
        F.sum(col(name) * col("weight")),
        F.sum(when(col(name).isNotNull(), col("weight"))),
    )


def _summary_stats(name: str) -> Column:
    return struct(
        _weighted_mean(name).alias("mean"),
        stddev_pop(name).alias("deviation"),
        F.min(name).alias("low"),
        F.max(name).alias("high"),
    ).alias(name)


def _clip_and_centre(value: Column, stats: Row) -> Column:
    return (
        least(
            greatest(coalesce(value, lit(stats.mean)), lit(stats.low)), lit(stats.high)
        )
        - stats.mean
    )
