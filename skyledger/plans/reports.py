"""KPI reports and dashboard datasets as jobs of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import dashboards as dash
from skyledger.operators import kpis
from skyledger.operators.cleaning import first_aircraft_record
from skyledger.plans.inputs import cleaned, raw


def busiest_airports(spark: SparkSession, root: str) -> DataFrame:
    return kpis.busiest_airports(raw(spark, root, "flights"), raw(spark, root, "airports"))


def airline_ontime(spark: SparkSession, root: str) -> DataFrame:
    return kpis.airline_ontime(raw(spark, root, "flights"), raw(spark, root, "airlines"))


def monthly_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    return kpis.monthly_delay_trend(raw(spark, root, "flights"))


def airport_dep_arr_delay(spark: SparkSession, root: str) -> DataFrame:
    return kpis.airport_dep_arr_delay(raw(spark, root, "flights"), raw(spark, root, "airports"))


def cancellations_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return kpis.cancellations_by_airline(raw(spark, root, "flights"), raw(spark, root, "airlines"))


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return kpis.peak_hours(raw(spark, root, "flights"))


def delay_categories(spark: SparkSession, root: str) -> DataFrame:
    return kpis.delay_categories(raw(spark, root, "flights"))


def longest_routes(spark: SparkSession, root: str) -> DataFrame:
    return kpis.longest_routes(raw(spark, root, "flights"), raw(spark, root, "airports"))


def route_seat_miles(spark: SparkSession, root: str) -> DataFrame:
    fleet = first_aircraft_record(raw(spark, root, "aircraft", with_order=True))
    return kpis.route_seat_miles(raw(spark, root, "flights"), fleet)


def weekday_delays(spark: SparkSession, root: str) -> DataFrame:
    return kpis.weekday_delays(raw(spark, root, "flights"))


def handbook_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.handbook_kpis(raw(spark, root, "flights"))


def airline_reliability(spark: SparkSession, root: str) -> DataFrame:
    return kpis.airline_reliability(raw(spark, root, "flights"), raw(spark, root, "airlines"))


def airport_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    return kpis.airport_bottlenecks(raw(spark, root, "flights"), raw(spark, root, "airports"))


def delay_root_causes(spark: SparkSession, root: str) -> DataFrame:
    return kpis.delay_root_causes(raw(spark, root, "flights"))


def route_performance(spark: SparkSession, root: str) -> DataFrame:
    return kpis.route_performance(raw(spark, root, "flights"))


def weather_disruptions(spark: SparkSession, root: str) -> DataFrame:
    return kpis.weather_disruptions(raw(spark, root, "flights"), raw(spark, root, "weather_obs"))


def airline_performance(spark: SparkSession, root: str) -> DataFrame:
    return kpis.airline_performance(raw(spark, root, "flights"), raw(spark, root, "airlines"))


def airport_ops_metrics(spark: SparkSession, root: str) -> DataFrame:
    return kpis.airport_ops_metrics(raw(spark, root, "flights"), raw(spark, root, "airports"))


def daily_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.daily_delay_summary(raw(spark, root, "flights"))


def exec_summary(spark: SparkSession, root: str) -> DataFrame:
    return dash.exec_summary(cleaned(spark, root))


def airline_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return dash.airline_scorecard(cleaned(spark, root), raw(spark, root, "airlines"))


def airport_metrics_extract(spark: SparkSession, root: str) -> DataFrame:
    return dash.airport_metrics_extract(cleaned(spark, root))


def route_popularity(spark: SparkSession, root: str) -> DataFrame:
    return dash.route_popularity(cleaned(spark, root))


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return dash.status_breakdown(cleaned(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return dash.hourly_profile(cleaned(spark, root))


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return dash.monthly_volume(cleaned(spark, root))


def cause_minutes(spark: SparkSession, root: str) -> DataFrame:
    return dash.cause_minutes(cleaned(spark, root))


def airline_ranking(spark: SparkSession, root: str) -> DataFrame:
    return dash.airline_ranking(cleaned(spark, root), raw(spark, root, "airlines"))


def airline_delay_severity(spark: SparkSession, root: str) -> DataFrame:
    return dash.airline_delay_severity(cleaned(spark, root), raw(spark, root, "airlines"))


def top_origins(spark: SparkSession, root: str) -> DataFrame:
    return dash.top_origins(cleaned(spark, root))


def top_origin_taxi_out(spark: SparkSession, root: str) -> DataFrame:
    return dash.top_origin_taxi_out(cleaned(spark, root))


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return dash.top_routes(cleaned(spark, root))


def most_delayed_routes(spark: SparkSession, root: str) -> DataFrame:
    return dash.most_delayed_routes(cleaned(spark, root))


def weather_condition_impact(spark: SparkSession, root: str) -> DataFrame:
    return dash.weather_condition_impact(cleaned(spark, root))


def wind_delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    return dash.wind_delay_distribution(cleaned(spark, root))
