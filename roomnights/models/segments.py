"""Group listings into market segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, ln, log1p, when

from roomnights.plans.staging import current_listings
from roomnights.session import checkpointed


def segment_listings(
    listings: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster listings with k-means on standardised capacity, price, minimum stay and review count.

    Listings with a null or invalid value for any of the four features are dropped.
    """
    feature_exprs = {
        "guests": when(col("accommodates") > 0, col("accommodates")),
        "price": ln("price"),
        "minimum_stay": ln("minimum_nights"),
        "reviews": log1p("number_of_reviews"),
    }
    current_df = current_listings(
        listings, "accommodates", "price", "minimum_nights", "number_of_reviews"
    )
    features_df = checkpointed(
        current_df.select(
            "listing_id", *(expr.alias(name) for name, expr in feature_exprs.items())
        ).dropna()
    )
    if features_df.isEmpty():
        return features_df.select("listing_id", lit(0).alias("segment"))

    vectors_df = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="traits"
    ).transform(features_df)
    scaled_df = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    # The default block solver fails when there are fewer distinct listings than segments.
    k_means = KMeans(
        k=n_segments,
        seed=seed,
        tol=0.01,
        maxIter=50,
        solver="row",
        predictionCol="segment",
    )
    return k_means.fit(scaled_df).transform(scaled_df).select("listing_id", "segment")
