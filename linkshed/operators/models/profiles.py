"""Locality service profiles, derived by k-means clustering instead of fixed quadrants."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from linkshed.toolkit.statistics import with_group_aggregates
from linkshed.toolkit.workspace import checkpoint, save_with_metrics, run_concurrently

MEASURES = ("destinations", "trips", "mean_minutes", "weekend_share")
CLUSTER_FEATURES = (
    "ln(destinations)",
    "ln(trips)",
    "ln(mean_minutes)",
    "weekend_share",
)
# A few very busy localities can trap k-means in poor local optima, so keep the best of several initializations.
NUM_INITIALIZATIONS = 6


def service_measures(summary: DataFrame) -> DataFrame:
    """Compute the destination count, trip count, mean travel time and weekend share per origin locality code."""
    return summary.groupBy(col("from_loc_code").alias("loc_code")).agg(
        expr("count(DISTINCT to_loc_code) AS destinations"),
        expr("sum(number_of_trips_per_day) AS trips"),
        expr("avg(travel_time_median) AS mean_minutes"),
        expr(
            "sum(weekend * number_of_trips_per_day) / sum(number_of_trips_per_day) AS weekend_share"
        ),
    )


def cluster_profiles(measures: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each :func:`service_measures` row a ``cluster`` using k-means on standardized :data:`CLUSTER_FEATURES`."""
    feature_stats, scaled_features = {}, []
    for index, feature_sql in enumerate(CLUSTER_FEATURES):
        feature_stats[f"mean_{index}"] = expr(f"avg({feature_sql})")
        feature_stats[f"deviation_{index}"] = expr(
            f"if(min({feature_sql}) < max({feature_sql}), stddev_pop({feature_sql}), NULL)"
        )
        scaled_features.append(
            expr(f"coalesce(({feature_sql} - mean_{index}) / deviation_{index}, 0)")
        )
    training_data = with_group_aggregates(measures, [], **feature_stats).withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    training_data, row_count = save_with_metrics(
        checkpoint, training_data.drop(*feature_stats), "count(*)"
    )
    if not row_count:
        return measures.withColumn("cluster", lit(0))

    estimators = [
        KMeans(
            k=num_clusters, seed=seed, initSteps=3, tol=0.01, predictionCol="cluster"
        )
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        training_data.sparkSession,
        *[partial(estimator.fit, training_data) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_data)
        .drop("features")
    )


def cluster_centres(profiles: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid in the original units, using the geometric mean for log-scaled features."""
    centroid_exprs = [
        f"avg({feature_sql})" if feature_sql == name else f"exp(avg({feature_sql}))"
        for name, feature_sql in zip(MEASURES, CLUSTER_FEATURES)
    ]
    aggregates = [
        expr(expression).alias(name)
        for name, expression in zip(MEASURES, centroid_exprs)
    ]
    return profiles.groupBy("cluster").agg(count("*").alias("size"), *aggregates)
