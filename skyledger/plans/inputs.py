"""Raw inputs and the cleaned flights table, read from a root folder."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.cleaning import clean_flights
from skyledger.session import lake_root
from skyledger.sources.tables import read_raw, write_table


def raw(spark: SparkSession, root: str, name: str, with_order: bool = False) -> DataFrame:
    return read_raw(spark, root, name, with_order=with_order)


def cleaned(spark: SparkSession, root: str, keep_order: bool = True) -> DataFrame:
    """Cleaned legs (38 columns, plus the table-order key when kept)."""
    return clean_flights(raw(spark, root, "flights", with_order=True),
                         raw(spark, root, "aircraft", with_order=True),
                         raw(spark, root, "weather_obs"), keep_order=keep_order)


def root_tag(root: str) -> str:
    """Short stable tag of an input folder, used to key published tables."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def lake_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of all versions of a published table made from the input ``root``."""
    return f"{lake_root(spark)}/{name}/{root_tag(root)}"


def new_version() -> str:
    """Name of a new version; names sort by time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a table made from the input ``root`` to a new version under the lake, and read it back.

    Versions lie under ``<lake>/<name>/<tag of root>/`` and sort by time. None is
    ever written again, so whoever still reads an earlier one is not disturbed.
    """
    spark = df.sparkSession
    return spark.read.parquet(write_table(df, f"{lake_path(spark, root, name)}/{new_version()}"))


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None where the path holds none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def source_state(spark: SparkSession, root: str, names: tuple[str, ...]) -> str:
    """Fingerprint of the files of some feeds: paths, sizes and times, without their content."""
    state = []
    for name in names:
        for suffix in ("parquet", "csv"):
            try:
                files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{name}.{suffix}")
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            state.append((name, suffix, *files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))
    return hashlib.sha1(repr(state).encode()).hexdigest()


def made_once(spark: SparkSession, root: str, name: str, sources: tuple[str, ...], make: Callable[[], DataFrame]) -> DataFrame:
    """The newest version of a table made from the same source files; made and published first where there is none.

    ``<name>_made`` lists each version with the state of its sources, once it is complete.
    """
    state = source_state(spark, root, sources)
    made = read_if_any(spark, f"{lake_path(spark, root, f'{name}_made')}/*")
    known = made.filter(F.col("state") == state).orderBy(F.desc("path")).first() if made is not None else None
    if known is not None:
        table = read_if_any(spark, known["path"])  # an old version may have been deleted
        if table is not None:
            return table
    path = write_table(make(), f"{lake_path(spark, root, name)}/{new_version()}")
    publish(spark.createDataFrame([(state, path)], "state string, path string"), root, f"{name}_made")
    return spark.read.parquet(path)


#: Feeds that the cleaned legs come from.
CLEANED_SOURCES = ("flights", "aircraft", "weather_obs")


def published_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned legs written once under the lake and read back.

    For jobs that read the cleaned legs several times (feature table, graph,
    forecast, closure, models): each consumer then scans only its columns from
    Parquet instead of re-parsing and re-joining the raw feeds. While the feeds
    stay as they are, later calls read the same version.
    """
    return made_once(spark, root, "cleaned_flights_work", CLEANED_SOURCES, lambda: cleaned(spark, root, keep_order=True))
