"""Feature, graph and forecast jobs of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import parse_timestamp
from skyledger.operators import features as fe
from skyledger.operators import graph as gr
from skyledger.operators import timeseries as tsr
from skyledger.operators.asof import with_last_report
from skyledger.operators.cleaning import CLEANED_COLUMNS, land_flights
from skyledger.operators.connections import lost_connections
from skyledger.plans.inputs import cleaned, publish, published_cleaned, raw
from skyledger.plans.quality_jobs import publish_current_legs

# The 20 columns the feature table adds to the 38 cleaned columns.
FEATURE_COLUMNS = [
    "is_holiday", "is_weekend", "origin_hourly_traffic", "carrier_30day_delay_rate", "forecast_temp",
    "forecast_wind_speed", "forecast_visibility", "forecast_precip", "is_bad_weather",
    "origin_betweenness_centrality", "origin_pagerank", "origin_node_degree", "dest_pagerank",
    "dest_betweenness_centrality", "route_network_centrality_index", "turnaround_wind_interaction",
    "congestion_weather_index", "carrier_route_historical_risk", "is_peak_afternoon_bank", "is_delayed_15m",
]


def feature_table(clean: DataFrame, metrics: DataFrame | None, holidays: list[str] | None = None,
                  history: DataFrame | None = None) -> DataFrame:
    """The 58-column pre-flight feature table (plus the table-order key when present).

    Delay rates of carriers and routes are learned from ``history``, by default from all of ``clean``.
    """
    history = clean if history is None else history
    legs = fe.calendar_flags(clean, holidays)
    legs = fe.with_origin_hourly_traffic(legs)
    legs = fe.with_carrier_delay_rate(legs, history)
    legs = fe.weather_features(legs)
    legs = fe.interaction_features(legs)
    legs = fe.with_carrier_route_risk(legs, history)
    if metrics is None:
        legs = legs.withColumns({
            "origin_betweenness_centrality": F.lit(0.05), "origin_pagerank": F.lit(0.10),
            "origin_node_degree": F.lit(100).cast("long"), "dest_pagerank": F.lit(0.10),
            "dest_betweenness_centrality": F.lit(0.05), "route_network_centrality_index": F.lit(10.0)})
    else:
        legs = gr.with_centrality(legs, metrics)
    legs = fe.delay_targets(legs)
    extra = [c for c in ("_row_order",) if c in legs.columns]
    return legs.select(*CLEANED_COLUMNS, *FEATURE_COLUMNS, *extra)


def graph_metrics(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    return gr.airport_graph_metrics(gr.route_edges(clean if clean is not None else cleaned(spark, root)))


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    clean = published_cleaned(spark, root)
    return feature_table(clean, graph_metrics(spark, root, clean)).drop("_row_order")


def calendar_flags(spark: SparkSession, root: str) -> DataFrame:
    return fe.calendar_flags(cleaned(spark, root)).select(
        "flight_id", "flight_date", "day_of_week", "is_weekend", "is_holiday")


def origin_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return fe.origin_hourly_traffic(cleaned(spark, root))


def carrier_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    return fe.carrier_delay_rate(cleaned(spark, root))


def weather_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.weather_features(cleaned(spark, root)).select(
        "flight_id", "weather_condition", "forecast_temp", "forecast_wind_speed", "forecast_visibility",
        "forecast_precip", "is_bad_weather")


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    legs = fe.weather_features(fe.with_origin_hourly_traffic(published_cleaned(spark, root)))
    return fe.interaction_features(legs).select(
        "flight_id", "turnaround_wind_interaction", "congestion_weather_index", "is_peak_afternoon_bank")


def carrier_route_risk(spark: SparkSession, root: str) -> DataFrame:
    return fe.carrier_route_risk(cleaned(spark, root))


def delay_targets(spark: SparkSession, root: str) -> DataFrame:
    return fe.delay_targets(cleaned(spark, root)).select("flight_id", "arr_delay_mins", "is_delayed_15m")


def turnaround_buffer(spark: SparkSession, root: str) -> DataFrame:
    return fe.turnaround_buffer(raw(spark, root, "flights"))


def trailing_carrier_rate(spark: SparkSession, root: str) -> DataFrame:
    return fe.trailing_carrier_rate(cleaned(spark, root))


def prior_route_risk(spark: SparkSession, root: str) -> DataFrame:
    return fe.prior_route_risk(cleaned(spark, root))


def route_edges(spark: SparkSession, root: str) -> DataFrame:
    return gr.route_edges(cleaned(spark, root))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    return gr.pagerank(gr.route_edges(cleaned(spark, root)))


def betweenness(spark: SparkSession, root: str, cost: str = "flight_count") -> DataFrame:
    return gr.betweenness(gr.route_edges(cleaned(spark, root)), cost=cost)


def airport_graph_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Compute the per-airport graph metrics and publish them."""
    return publish(graph_metrics(spark, root), root, "airport_graph_metrics").orderBy(F.desc("pagerank"), "airport_code")


def with_centrality(spark: SparkSession, root: str) -> DataFrame:
    clean = published_cleaned(spark, root)
    return gr.route_centrality(clean, graph_metrics(spark, root, clean))


def route_corridors(spark: SparkSession, root: str) -> DataFrame:
    edges = gr.materialize(gr.route_edges(cleaned(spark, root)))
    return gr.route_corridors(edges, raw(spark, root, "airports"), gr.airport_graph_metrics(edges))


def route_distances(spark: SparkSession, root: str) -> DataFrame:
    return gr.route_distances(raw(spark, root, "flights"), raw(spark, root, "airports"))


def closure_impact(spark: SparkSession, root: str, airport: str | None = None) -> DataFrame:
    """Closure exposure at ``airport``, by default the usual hub or, where no leg touches it, the busiest origin."""
    clean = published_cleaned(spark, root)
    return gr.closure_impact(clean, airport=airport or gr.closure_hub(clean))


def same_day_cascade(spark: SparkSession, root: str, airport: str | None = None) -> DataFrame:
    clean = published_cleaned(spark, root)
    return gr.same_day_cascade(clean, airport=airport or gr.closure_hub(clean))


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    return tsr.daily_series(cleaned(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return tsr.lag_features(tsr.daily_series(cleaned(spark, root)))


def fit_hub_models(spark: SparkSession, root: str) -> DataFrame:
    return tsr.fit_hub_models(tsr.lag_features(tsr.daily_series(cleaned(spark, root))))


def hub_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The 14 days after the last flight date of all legs, those without an origin included."""
    clean = published_cleaned(spark, root)
    last = clean.agg(F.max("flight_date")).first()[0]
    return tsr.forecast_hubs(gr.materialize(tsr.daily_series(clean)), last)


def forecast_hub_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Fit per-hub models, forecast 14 days and publish the forecast table."""
    return publish(hub_forecast(spark, root), root, "hub_capacity_forecast")


def backtest_hub_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast of the last 14 days from earlier data, against what happened."""
    last = land_flights(raw(spark, root, "flights")).agg(F.max("flight_date")).first()[0]
    return tsr.backtest_hubs(gr.materialize(tsr.daily_series(cleaned(spark, root))), last)


def hub_forecast_summary(spark: SparkSession, root: str, hub: str | None = None,
                         alerts: list[str] | None = None) -> DataFrame:
    forecast = gr.materialize(hub_forecast(spark, root))
    if hub is None:
        row = forecast.agg(F.min("airport_code")).first()
        busiest = gr.hub_of(cleaned(spark, root))
        hub = busiest if forecast.filter(F.col("airport_code") == busiest).limit(1).count() else row[0]
    return tsr.hub_forecast_summary(forecast, hub or "", alerts)


def legs_with_departure_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every received leg with the last report that its origin had made by the scheduled departure."""
    legs = raw(spark, root, "flights").select("flight_id", "origin_airport", parse_timestamp("crs_dep_time").alias("crs_dep_time"))
    return with_last_report(legs, raw(spark, root, "weather_obs", with_order=True))


def closure_lost_connections(spark: SparkSession, root: str, airport: str | None = None) -> DataFrame:
    """Trips that an afternoon closure of a hub makes impossible or later, connections included."""
    legs = publish_current_legs(spark, root)
    return lost_connections(legs, airport or gr.closure_hub(legs))
