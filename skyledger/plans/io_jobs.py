"""Landing, warehouse loading, BI export and streaming jobs of (spark, root)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.inputs import cleaned, raw
from skyledger.session import lake_root
from skyledger.sources import extracts, landing
from skyledger.streaming import flights as streams


def _tag(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def land_raw_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.land_raw_files(spark, root, f"{lake_root(spark)}/raw/{_tag(root)}")


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    return landing.load_star_schema(spark, root, f"{lake_root(spark)}/warehouse/{_tag(root)}")


def export_bi_extracts(spark: SparkSession, root: str) -> DataFrame:
    return extracts.export_bi_extracts(spark, cleaned(spark, root), raw(spark, root, "airlines"),
                                       f"{lake_root(spark)}/bi/{_tag(root)}")


def _stream_paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = f"{lake_root(spark)}/streams/{_tag(root)}/{name}"
    return f"{base}/table", f"{base}/checkpoint"


def stream_flight_landing(spark: SparkSession, root: str) -> DataFrame:
    out, chk = _stream_paths(spark, root, "flight_landing")
    return streams.land_flight_stream(spark, root, out, chk)


def stream_origin_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    out, chk = _stream_paths(spark, root, "origin_hourly_traffic")
    return streams.stream_origin_hourly_traffic(spark, root, out, chk)


def stream_airline_ontime(spark: SparkSession, root: str) -> DataFrame:
    out, chk = _stream_paths(spark, root, "airline_ontime")
    return streams.stream_airline_ontime(spark, root, raw(spark, root, "airlines"), out, chk)


def stream_departure_revisions(spark: SparkSession, root: str) -> DataFrame:
    out, chk = _stream_paths(spark, root, "departure_revisions")
    return streams.stream_departure_revisions(spark, root, out, chk)


def stream_tight_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    out, chk = _stream_paths(spark, root, "tight_turnarounds")
    return streams.stream_tight_turnarounds(spark, root, out, chk)
