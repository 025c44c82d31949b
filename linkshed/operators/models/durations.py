"""Trip duration models: regression for unseen routes and outlier scoring."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, lit, log, median, pmod, xxhash64

from linkshed.functions.sphere import distance_sql
from linkshed.operators.spatial.geometry import located_stops
from linkshed.operators.timetable.calls import (
    TIMED_CALL_ORDER,
    first_last_call_aggs,
    group_calls_by_trip,
    sortable_call_struct,
    trip_span_columns,
)
from linkshed.toolkit.joins import join_null_safe, union_all
from linkshed.toolkit.ordered import OrderedGroups, nearest_non_null
from linkshed.toolkit.sizing import KeyLoad
from linkshed.toolkit.workspace import run_concurrently, stash

# Standard GTFS route types. Extended route types fall into the baseline category.
BASIC_ROUTE_TYPES = (0, 1, 2, 3, 4, 5, 6, 7, 11, 12)
# Default estimate when nothing has been fitted: 24 km/h plus half a minute per call.
NOMINAL_MINUTES_SQL = "(2.5D * length_km + 0.5D * call_count)"
FOLDS = 3
# Residual, on the natural log scale, at which a trip gets half weight in the final fit.
HALF_WEIGHT_ERROR = 0.5

REGRESSION_TERMS = {
    "log_length": "ln(length_km + 0.2)",
    "log_calls": "ln(call_count)",
    **{f"type_{code}": f"double(route_type <=> {code})" for code in BASIC_ROUTE_TYPES},
    **{f"hour_{hour}": f"double(start_hour <=> {hour})" for hour in range(24)},
}

# Grouping keys for the effects on expected duration, from most general to most specific. Only the first spans routes.
EFFECT_GROUP_KEYS = (
    ("route_type", "start_hour"),
    ("route_id",),
    ("route_id", "first_stop_id", "last_stop_id"),
    ("route_id", "start_hour"),
)
MIN_PEERS = 5
# Natural log residuals are quantized to thousandths, which bounds the cardinality for the exact median.
LOG_SCALE = 1000
MIN_RELATIVE_SPREAD = 0.05
MIN_SPREAD_MINUTES = 0.5
# Fallback median absolute deviation (MAD) for routes with too few trips to estimate it.
DEFAULT_SPREAD = 250
# Scale factor from MAD to standard deviation for a normal distribution.
MAD_TO_SIGMA = 1.4826


def trip_features(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Compute terminal stops, call count, length, start hour and duration for each trip of a known route.

    Length is measured over the stops that have coordinates.
    """
    stop_key_load = KeyLoad.of(stop_times, "stop_id")
    calls = stop_key_load.join(
        stop_times.select("trip_id", *TIMED_CALL_ORDER), located_stops(stops), "left"
    )
    return (
        group_calls_by_trip(calls, stop_times)
        .bounded(stop_key_load.size)
        .before(
            previous_sequence=nearest_non_null("stop_sequence"),
            from_lon=nearest_non_null("lon"),
            from_lat=nearest_non_null("lat"),
        )
        .rows()
        .withColumn(
            "hop_km",
            expr(f"{distance_sql('from_lon', 'from_lat', 'lon', 'lat')} / 1000"),
        )
        .groupBy("trip_id")
        .agg(
            expr("count_if(NOT stop_sequence <=> previous_sequence) AS call_count"),
            expr("coalesce(sum(hop_km), 0) AS length_km"),
            *first_last_call_aggs(sortable_call_struct()),
        )
        .join(trips, "trip_id")
        .select(
            "trip_id",
            "route_id",
            "route_type",
            "call_count",
            "length_km",
            *trip_span_columns(),
        )
        .selectExpr(
            "*",
            "int(start_secs div 3600 % 24) AS start_hour",
            "duration_secs / 60 AS actual_minutes",
        )
    )


def fit_duration_model(features: DataFrame) -> PipelineModel:
    """Fit a log-linear model whose ``transform`` adds ``predicted_minutes`` to the output of :func:`trip_features`.

    The normal equation solver needs only one aggregation over the trips per fit. A second fit downweights trips
    with large residuals in the first, such as those whose length is inflated by a bad coordinate.
    """
    if features.isEmpty():
        fallback_stage = SQLTransformer(
            statement=f"SELECT *, {NOMINAL_MINUTES_SQL} AS predicted_minutes FROM __THIS__"
        )
        return PipelineModel([fallback_stage])
    terms_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in REGRESSION_TERMS.items()
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {terms_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(REGRESSION_TERMS), outputCol="features"),
    ]
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    training_data = features.withColumns(
        {"label": log("actual_minutes"), "weight": lit(1.0)}
    )
    initial_predictions = (
        Pipeline(stages=[*feature_stages, regression])
        .fit(training_data)
        .transform(training_data)
    )
    weight = expr(f"1 / (1 + pow((label - prediction) / {HALF_WEIGHT_ERROR}, 2))")
    inverse_log_stage = SQLTransformer(
        statement="SELECT *, exp(prediction) AS predicted_minutes FROM __THIS__"
    )
    reweighted_data = initial_predictions.withColumn("weight", weight).select(
        *training_data.columns
    )
    return Pipeline(stages=[*feature_stages, regression, inverse_log_stage]).fit(
        reweighted_data
    )


def predict_unseen_routes(features: DataFrame) -> DataFrame:
    """Return an out-of-fold prediction for each trip, using cross-validation grouped by route."""
    fold = pmod(xxhash64("route_id"), lit(FOLDS))
    fit_tasks = [
        partial(fit_duration_model, features.filter(fold != test_fold))
        for test_fold in range(FOLDS)
    ]
    output_columns = ("trip_id", "route_id", "actual_minutes", "predicted_minutes")
    return union_all(
        model.transform(features.filter(fold == test_fold)).select(*output_columns)
        for test_fold, model in enumerate(
            run_concurrently(features.sparkSession, *fit_tasks)
        )
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the median absolute error in minutes of the model and of a median-duration baseline."""
    return predictions.withColumn(
        "constant", predictions.agg(median("actual_minutes")).scalar()
    ).selectExpr(
        "count(*) AS trips",
        "approx_percentile(abs(predicted_minutes - actual_minutes), 0.5) AS model_error",
        "approx_percentile(abs(constant - actual_minutes), 0.5) AS constant_error",
    )


def unusual_trips(features: DataFrame, threshold: float) -> DataFrame:
    """Compute a robust z-score for each timed trip's duration and flag outliers.

    The expected duration is estimated by median polish on log(actual / nominal minutes): for each grouping in
    :data:`EFFECT_GROUP_KEYS`, the group median is subtracted from the residuals if the group has enough trips.
    Medians keep outliers from biasing the estimate. ``score`` is non-negative; ``excess_minutes`` gives the direction.
    """
    residual_sql = (
        f"rint({LOG_SCALE} * ln(greatest(actual_minutes, 0.1) / {NOMINAL_MINUTES_SQL}))"
    )
    trips = stash(
        features.filter("actual_minutes IS NOT NULL").withColumn(
            "deviation", expr(residual_sql)
        )
    )
    effect_sql = f"if(peers >= {MIN_PEERS}, rint(middle), 0)"
    column_updates = {
        "deviation": expr(f"deviation - {effect_sql}"),
        "learnt": expr(f"learnt + {effect_sql}"),
    }

    def subtract_group_effect(df: DataFrame) -> DataFrame:
        return df.withColumns(column_updates).drop("peers", "middle")

    cross_route_keys, *within_route_groupings = EFFECT_GROUP_KEYS
    adjusted_trips = subtract_group_effect(
        _join_peer_stats(
            trips.withColumn("learnt", lit(0.0)), cross_route_keys, "deviation"
        )
    )
    route_groups = OrderedGroups.of(
        adjusted_trips, ["route_id"], (), sized_by=trips
    ).bounded(len(EFFECT_GROUP_KEYS) * trips.count())
    for group_keys in within_route_groupings:
        route_groups = _with_peer_stats(route_groups, group_keys, "deviation").map(
            subtract_group_effect
        )

    min_sigma_sql = f"greatest({math.log1p(MIN_RELATIVE_SPREAD)}D, log1p({MIN_SPREAD_MINUTES} / normal_minutes))"
    return (
        _with_peer_stats(route_groups, ["route_id"], "abs(deviation)")
        .rows()
        .withColumn(
            "spread", expr(f"if(peers >= {MIN_PEERS}, middle, {DEFAULT_SPREAD})")
        )
        .withColumn(
            "normal_minutes", expr(f"{NOMINAL_MINUTES_SQL} * exp(learnt / {LOG_SCALE})")
        )
        .withColumn(
            "score",
            expr(
                f"abs(deviation) / greatest({MAD_TO_SIGMA}D * spread, {LOG_SCALE} * {min_sigma_sql})"
            ),
        )
        .selectExpr(
            "trip_id",
            "route_id",
            "start_hour",
            "actual_minutes",
            "normal_minutes",
            "actual_minutes - normal_minutes AS excess_minutes",
            "score",
            f"score >= {threshold!r} AS unusual",
        )
    )


def _peer_aggregates(value_sql: str) -> dict[str, Column]:
    return {"peers": count("*"), "middle": median(expr(value_sql))}


def _join_peer_stats(
    trips: DataFrame, group_keys: Sequence[str], value_sql: str
) -> DataFrame:
    """Join each group's row count (``peers``) and median of ``value_sql`` (``middle``). Safe for any group size."""
    aggregates = [agg.alias(name) for name, agg in _peer_aggregates(value_sql).items()]
    return join_null_safe(
        trips, stash(trips.groupBy(*group_keys).agg(*aggregates)), group_keys
    )


def _with_peer_stats(
    route_groups: OrderedGroups, group_keys: Sequence[str], value_sql: str
) -> OrderedGroups:
    """Add the same columns as :func:`_join_peer_stats` for groups within a route.

    Normal-sized routes use a window, which avoids a join and preserves their partitioning.
    """
    window_columns = {
        name: agg.over(Window.partitionBy(*group_keys))
        for name, agg in _peer_aggregates(value_sql).items()
    }
    oversized = (
        None
        if route_groups.oversized is None
        else _join_peer_stats(route_groups.oversized, group_keys, value_sql)
    )
    return replace(
        route_groups,
        ordinary=route_groups.ordinary.withColumns(window_columns),
        oversized=oversized,
    )
