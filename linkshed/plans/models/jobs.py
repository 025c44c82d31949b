"""Jobs that train, apply and evaluate models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from linkshed.operators.models import durations, profiles
from linkshed.plans.common import resolve_output_folder
from linkshed.plans.models.queries import trip_features
from linkshed.sources.tables import Tables
from linkshed.toolkit.files import replace_table
from linkshed.toolkit.workspace import discarding_stashes, run_concurrently, stash

log = logging.getLogger(__name__)


@discarding_stashes()
def trip_duration_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trip duration model on mode, length and start time, and predict each trip with its route held out.

    Writes and returns ``predictions``. Also writes ``errors``, compared against a constant baseline, and a ``model``
    fitted on all trips. Load the model with ``PipelineModel.load`` and apply it to ``trip_features``.
    """
    folder = resolve_output_folder(spark, output_dir, "trip_duration_model")
    features = stash(trip_features(spark, data_dir).filter("duration_secs > 0"))
    predictions, _ = run_concurrently(
        spark,
        lambda: replace_table(
            durations.predict_unseen_routes(features), f"{folder}/predictions"
        ),
        lambda: durations.fit_duration_model(features)
        .write()
        .overwrite()
        .save(f"{folder}/model"),
    )
    errors = replace_table(
        durations.prediction_errors(predictions), f"{folder}/errors"
    ).first()
    log.info(
        "Median error on unseen routes: %s minutes; of a constant: %s",
        errors.model_error,
        errors.constant_error,
    )
    return predictions


def locality_service_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster localities by reach, frequency, speed and weekend service, and write the centroids to ``centres``."""
    features = profiles.service_measures(Tables(spark, data_dir)["published_links"])
    clustered = profiles.cluster_profiles(features, clusters)
    folder = resolve_output_folder(spark, output_dir, "locality_service_clusters")
    centres = replace_table(profiles.cluster_centres(clustered), f"{folder}/centres")
    log.info("Service profiles: %s", centres.take(clusters))
    return clustered
