"""Read tables by name from a folder, detecting the storage format of each."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftleft

from linkshed.sources import shapefiles
from linkshed.sources.delimited import read_csv, read_summary_csv
from linkshed.sources.downloads import read_zip_files
from linkshed.sources.schemas import FEED_SCHEMAS, MissingColumnsError, apply_schema
from linkshed.toolkit.files import glob_paths, literal_pattern
from linkshed.toolkit.ordered import number_rows
from linkshed.toolkit.workspace import run_concurrently, stash

PARQUET_EXTENSION = ".parquet"
CSV_EXTENSIONS = (".txt", ".csv")
DOWNLOAD_TABLES = ("feed_archives", "boundary_archives")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the table at ``path``, detecting its format.

    A path ending in ``.txt`` or ``.csv`` is read as CSV. Download tables may be a folder of ZIP files, and
    ``localities`` may be a shapefile in a folder or a ZIP file. Anything else is read as Parquet.
    """
    path = path.rstrip("/")
    if path.endswith(CSV_EXTENSIONS):
        return (
            read_summary_csv(spark, path)
            if table_name == "published_links"
            else read_csv(spark, path)
        )
    if not path.endswith(PARQUET_EXTENSION) and not glob_paths(
        spark, path, f"*{PARQUET_EXTENSION}"
    ):
        if table_name in DOWNLOAD_TABLES:
            return read_zip_files(spark, path)
        if table_name == "localities":
            return _read_shapefile(spark, path)
    df = spark.read.parquet(literal_pattern(path))
    if (
        table_name in FEED_SCHEMAS
        and "archive_id" in df.columns
        and len(df.select("archive_id").distinct().take(2)) > 1
    ):
        raise ValueError(
            f"{path} holds several downloads, whose ids may clash. Join them up with merged_feed first"
        )
    return _normalize_boundaries(df) if table_name == "localities" else df


def _normalize_boundaries(boundaries_df: DataFrame) -> DataFrame:
    """Lowercase the column names and, if ``feature_id`` is missing, generate it in file and row order."""
    lowercase_cols = [
        boundaries_df[index].alias(name.lower())
        for index, name in enumerate(boundaries_df.columns)
    ]
    if "feature_id" in map(str.lower, boundaries_df.columns):
        return boundaries_df.select(*lowercase_cols)
    indexed_df = boundaries_df.select(
        *lowercase_cols,
        *map(expr, ("_metadata.file_path _file", "_metadata.row_index _index")),
    )
    files_df = number_rows(indexed_df.select("_file").distinct(), ["_file"], "_place")
    feature_id = shiftleft("_place", 32) + col("_index")
    return (
        indexed_df.join(stash(files_df), "_file")
        .withColumn("feature_id", feature_id)
        .drop("_file", "_index", "_place")
    )


def _read_shapefile(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".zip"):
        decoded_df = shapefiles.decode_archives(read_zip_files(spark, path))
    else:
        decoded_df = shapefiles.decode_folder(spark, path)
    decoded_df = shapefiles.with_feature_ids(
        shapefiles.accept_aligned_datums(decoded_df)
    )
    rejection = shapefiles.get_rejected_archives(decoded_df).first()
    if rejection or decoded_df.isEmpty():
        raise ValueError(
            f"Cannot use the boundaries in {path}: {rejection.reason if rejection else 'no shapefile'}"
        )
    missing_fields = decoded_df.selectExpr(
        "array_except(array('loc_code', 'locality'), field_names) AS names"
    )
    if missing_fields := missing_fields.filter("size(names) > 0").first():
        raise MissingColumnsError(
            f"The shapefile in {path} lacks required fields: {', '.join(missing_fields.names)}"
        )
    return stash(shapefiles.boundaries(decoded_df))


class Tables:
    """Catalog of a folder's tables: ``tables["stops"]`` reads ``stops.parquet`` or ``stops.txt`` and applies its schema.

    Keyword arguments override the paths of individual tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **path_overrides: str | None
    ) -> None:
        self._spark, self._folder = spark, str(folder)
        self._paths = {name: str(path) for name, path in path_overrides.items() if path}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return apply_schema(self.raw(name), name)

    def open_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables with their schemas applied, running file listing and validation concurrently."""
        loaders = {name: partial(self.__getitem__, name) for name in names}
        return dict(zip(loaders, run_concurrently(self._spark, *loaders.values())))

    def raw(self, name: str) -> DataFrame:
        """Return the table as stored, without type casting or schema validation."""
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self.path(name), name)
        return self._opened[name]

    def path(self, name: str) -> str:
        """Resolve the table's path, preferring Parquet, then CSV, then a folder with no extension."""
        if name in self._paths:
            return self._paths[name]
        for ext in (PARQUET_EXTENSION, *CSV_EXTENSIONS, ""):
            if matches := glob_paths(
                self._spark, self._folder, literal_pattern(name) + ext
            ):
                return matches[0]
        raise FileNotFoundError(f"No table {name} in {self._folder}")

    def csv_names(self) -> list[str]:
        """Return the sorted names of the tables stored as CSV."""
        paths = [
            path
            for ext in CSV_EXTENSIONS
            for path in glob_paths(self._spark, self._folder, f"[!._]*{ext}")
        ]
        return sorted({path.rpartition("/")[2].rpartition(".")[0] for path in paths})
