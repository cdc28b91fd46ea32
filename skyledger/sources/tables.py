"""Reading and writing tables: Parquet first, a CSV copy as the fallback.

Every raw read applies the declared schema, and adds a ``_row_order`` key that
records the table's own row order (file, then row inside the file). Spark has
no row order of its own, so operators that need "first in table order" take
this key instead of relying on partition order.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.columns import parse_date, parse_timestamp
from skyledger.session import ensure_checkpoint_dir
from skyledger.sources.schemas import OTHER_FEEDS, RAW_TABLES

ROW_ORDER = "_row_order"
# Feed time columns read as text and parsed by ``parse_timestamp``.
TIME_COLUMNS = {"crs_dep_time", "crs_arr_time", "actual_dep_time", "actual_arr_time", "utc_timestamp"}


def table_path(root: str, name: str, suffix: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{suffix}"


def _with_parquet_order(df: DataFrame) -> DataFrame:
    """Order rows by file path, then by place in the file; nothing about the files enters the plan."""
    return df.withColumn(ROW_ORDER, F.struct(F.col("_metadata.file_path").alias("file"),
                                             F.col("_metadata.row_index").alias("row")))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV as text, then cast each column to the declared type.

    Values that do not fit their type become null instead of failing the read.
    Time columns of the feeds stay text; use ``parse_timestamp`` downstream.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.csv(path, header=True, schema=text_schema, mode="PERMISSIVE")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(parse_date(c).alias(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(parse_timestamp(c).alias(field.name))
        else:
            cols.append(F.expr(f"try_cast(`{field.name}` as {field.dataType.simpleString()})")
                        .alias(field.name))
    return raw.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               with_order: bool = False) -> DataFrame:
    """Read a Parquet table; fall back to the sibling ``.csv`` copy.

    The fallback is taken when the Parquet copy is missing or unreadable. When
    neither copy can be read the original error is raised.
    """
    try:
        found = spark.read.parquet(path)  # reads a footer, so an unreadable copy fails here
    except (PySparkException, Py4JJavaError) as parquet_error:
        if schema is None:
            raise
        try:
            df = read_csv(spark, os.path.splitext(path)[0] + ".csv", schema)
        except AnalysisException:
            raise parquet_error from None
        return df.withColumn(ROW_ORDER, F.monotonically_increasing_id()) if with_order else df
    df = spark.read.schema(schema).parquet(path) if schema is not None else found
    return _with_parquet_order(df) if with_order else df


def read_raw(spark: SparkSession, root: str, name: str, with_order: bool = False) -> DataFrame:
    """Read one of the feeds under ``root`` with its declared schema."""
    return read_table(spark, table_path(root, name), (RAW_TABLES | OTHER_FEEDS)[name], with_order=with_order)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str | None = None) -> str:
    """Overwrite a table at ``path``; Parquet unless the path ends in ``.csv``."""
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    else:
        writer.parquet(path)
    return path


#: A join side with at most this many rows is sent whole to every executor.
SMALL_ROWS = 200_000
#: The same for rows of a few short values, which take about 150 bytes each there.
LOOKUP_ROWS = 3_000_000


def small_side(df: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """Compute a derived table once, and mark it for a broadcast join if its row count shows that it is small."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most else df


def first_in_order(value: Column, order: Column | str = ROW_ORDER) -> Column:
    """Aggregate: the first non-null ``value`` by table order (null if none)."""
    order_col = F.col(order) if isinstance(order, str) else order
    return F.min_by(value, F.when(value.isNotNull(), order_col))
