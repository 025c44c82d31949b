"""Newline-delimited GeoJSON, which Spark can write in parallel and mapping tools can stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, to_json

from linkshed.toolkit.files import literal_pattern


def geojson_feature(properties: Sequence[str]) -> Column:
    """Build a GeoJSON Feature from the given property columns, with ``geom`` as a MultiPolygon or an explicit null."""
    geometry = expr(
        "if(geom IS NULL, NULL, struct('MultiPolygon' AS type, geom AS coordinates)) AS geometry"
    )
    feature = struct(
        lit("Feature").alias("type"), struct(*properties).alias("properties"), geometry
    )
    return to_json(feature, {"ignoreNullFields": "false"})


def write_features(df: DataFrame, properties: Sequence[str], path: str) -> DataFrame:
    """Overwrite ``path`` with one line of UTF-8 GeoJSON per row, and read it back as a ``feature`` column."""
    df.select(geojson_feature(properties)).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(literal_pattern(path)).toDF("feature")
