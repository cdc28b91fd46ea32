"""Airport route network: edges, degrees, PageRank, betweenness, hub-closure
exposure and map corridors.

The flight-scale work (one row per leg) is the edge aggregate; everything after
it runs on the route graph, whose size is bounded by airport pairs rather than
by the number of legs. PageRank iterates DataFrame joins and aggregates with
reliable checkpoints; betweenness runs Brandes' algorithm for a slice of source
airports per task.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
import logging

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.columns import round_half_up
from skyledger.session import ensure_checkpoint_dir
from skyledger.sources.tables import ROW_ORDER, first_in_order, small_side

log = logging.getLogger(__name__)

# Source airports of each betweenness task; every task holds the route graph,
# which is bounded by airport pairs.
SOURCES_PER_TASK = 32


def route_edges(cleaned: DataFrame) -> DataFrame:
    """One row per directed (origin, destination): legs, mean arrival delay, first distance."""
    return cleaned.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.avg("arr_delay_mins").alias("avg_delay"),
        first_in_order(F.col("distance_miles"), ROW_ORDER).alias("distance"))


def materialize(table: DataFrame) -> DataFrame:
    """Write a small derived table (edges, daily series) to the shared checkpoint folder once.

    The graph and forecast steps read such tables many times; without this each
    read would rescan and re-aggregate every flight leg. A table that is
    already checkpointed is returned as is.
    """
    if getattr(table, "_skyledger_materialized", False):
        return table
    ensure_checkpoint_dir(table.sparkSession)
    out = table.checkpoint()
    out._skyledger_materialized = True
    return out


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every airport code at either end of an edge."""
    return (edges.select(F.col("origin_airport").alias("airport_code"))
            .union(edges.select(F.col("destination_airport").alias("airport_code"))).distinct())


def airport_degrees(edges: DataFrame) -> DataFrame:
    """Weighted inbound, outbound and total volume per airport."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("origin_airport").alias("airport_code"), F.lit(0).cast("long").alias("inb"),
                 F.col("flight_count").alias("outb")),
        F.struct(F.col("destination_airport").alias("airport_code"), F.col("flight_count").alias("inb"),
                 F.lit(0).cast("long").alias("outb")))))
    return ends.groupBy("airport_code").agg(
        F.sum("inb").cast("long").alias("inbound_flight_volume"),
        F.sum("outb").cast("long").alias("outbound_flight_volume")).withColumn(
        "total_node_degree", F.col("inbound_flight_volume") + F.col("outbound_flight_volume"))


def pagerank(edges: DataFrame, alpha: float = 0.85, tol: float = 1e-6, max_iter: int = 100,
             weight: str = "flight_count", rounds_per_check: int = 6, extrapolate: bool = True) -> DataFrame:
    """Weighted PageRank by power iteration on DataFrames.

    The target is r(v) = (1 - alpha) / N + alpha * (sum of r(u) w(u, v) / W(u)
    over in-edges + dangling mass / N). Because teleport and dangling mass are
    both spread uniformly, r is proportional to the fixed point of
    x = 1 + alpha * P^T x, which needs no global sum per round: each round is
    one join of x with the normalised edges and one grouped sum, and x is
    rescaled to sum 1 at the end. Every node carries a zero-weight self link so
    nodes without in-edges keep their row.

    Every ``rounds_per_check`` rounds the state is checkpointed to the shared
    checkpoint folder (cutting the lineage) and the exact PageRank operator G is
    applied once to the normalised vector r: since G contracts L1 distances by
    alpha, ||r - r*||_1 <= ||G r - r||_1 / (1 - alpha), and rounds stop once
    that bound is below N * tol. Between checks an Aitken step extrapolates
    each node's geometric tail, which the bound then verifies. Not converging
    within ``max_iter`` rounds raises.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    e = edges.select(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"),
                     F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("_wsum"))
    nodes = graph_nodes(edges).withColumnRenamed("airport_code", "node")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "airport_code string, pagerank double")
    links = (e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_wsum")).alias("p"),
                                          F.lit(False).alias("is_self"))
             .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                       F.lit(0.0).alias("p"), F.lit(True).alias("is_self")))).checkpoint()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_o"))
    x = (nodes.join(has_out, "node", "left")
         .select("node", F.coalesce("_o", F.lit(False)).alias("has_out"), F.lit(1.0).alias("x"),
                 F.lit(1.0).alias("x_prev"), F.lit(1.0).alias("x_prev2"))).checkpoint()
    done, bound, rounds = False, None, 0
    while rounds < max_iter and not done:
        for _ in range(max(1, min(rounds_per_check, max_iter - rounds))):
            x = _pagerank_step(x, links, alpha)
            rounds += 1
        x = x.checkpoint()
        bound = _pagerank_error_bound(x, links, alpha, n)
        done = bound <= n * tol
        log.info("pagerank rounds=%d error bound=%.3g target=%.3g", rounds, bound, n * tol)
        if not done and extrapolate and rounds >= 3:
            x = _aitken(x)
    if not done:
        raise RuntimeError(f"PageRank did not converge in {max_iter} rounds (error bound {bound})")
    total = x.agg(F.sum("x").alias("_t"))
    return (x.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
            .select(F.col("node").alias("airport_code"), (F.col("x") / F.col("_t")).alias("pagerank")))


def _pagerank_step(x: DataFrame, links: DataFrame, alpha: float) -> DataFrame:
    state = x.select(F.col("node").alias("src"), F.col("x").alias("_xv"), F.col("x_prev").alias("_xp"),
                     F.col("has_out").alias("_ho"))
    msgs = links.join(state, "src")
    self_link = F.col("is_self")
    agg = msgs.groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("p") * F.col("_xv")).alias("_s"), F.max(F.when(self_link, F.col("_xv"))).alias("_old"),
        F.max(F.when(self_link, F.col("_xp"))).alias("_old_prev"),
        F.max(F.when(self_link, F.col("_ho"))).alias("has_out"))
    return agg.select("node", "has_out", (F.lit(1.0) + alpha * F.col("_s")).alias("x"),
                      F.col("_old").alias("x_prev"), F.col("_old_prev").alias("x_prev2"))


def _pagerank_error_bound(x: DataFrame, links: DataFrame, alpha: float, n: int) -> float:
    """||G r - r||_1 / (1 - alpha) for r = x / sum(x): a bound on ||r - r*||_1."""
    sums = x.agg(F.sum("x").alias("t"), F.sum(F.when(~F.col("has_out"), F.col("x"))).alias("d")).first()
    total, dangling = sums["t"], (sums["d"] or 0.0) / sums["t"]
    r = x.select(F.col("node").alias("src"), (F.col("x") / total).alias("_r"))
    applied = links.join(r, "src").groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("p") * F.col("_r")).alias("_s"), F.max(F.when(F.col("is_self"), F.col("_r"))).alias("_r"))
    g = (1 - alpha) / n + alpha * (F.col("_s") + dangling / n)
    residual = applied.agg(F.sum(F.abs(g - F.col("_r")))).first()[0]
    return residual / (1 - alpha)


def _aitken(x: DataFrame) -> DataFrame:
    """Extrapolate each node's geometric tail: x + d1 q / (1 - q), q = d1 / d0."""
    d1 = F.col("x") - F.col("x_prev")
    d0 = F.col("x_prev") - F.col("x_prev2")
    q = F.try_divide(d1, d0)
    ok = (d0 != 0) & (q > 0) & (q < 0.99)
    return x.withColumn("x", F.when(ok, F.col("x") + d1 * q / (1 - q)).otherwise(F.col("x")))


BETWEENNESS_SCHEMA = T.StructType([T.StructField("airport_code", T.StringType()),
                                   T.StructField("partial", T.DoubleType())])


def _brandes_sources(sources: list, adj: dict) -> dict:
    """Brandes (2001) dependency sums for the given sources on a weighted digraph.

    ``adj`` maps node -> list of (neighbour, cost). Costs are compared exactly,
    so equal-cost paths are found as ties.
    """
    score: dict = {}
    for s in sources:
        dist = {s: 0}
        sigma = {s: 1}
        preds: dict = {s: []}
        order = []
        heap = [(0, s)]
        settled = set()
        while heap:
            d, v = heapq.heappop(heap)
            if v in settled:
                continue
            settled.add(v)
            order.append(v)
            for u, c in adj.get(v, ()):
                nd = d + c
                if u not in dist or nd < dist[u]:
                    dist[u] = nd
                    sigma[u] = sigma[v]
                    preds[u] = [v]
                    heapq.heappush(heap, (nd, u))
                elif nd == dist[u] and u not in settled:
                    sigma[u] += sigma[v]
                    preds[u].append(v)
        delta = {v: 0.0 for v in order}
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1.0 + delta[w])
            if w != s:
                score[w] = score.get(w, 0.0) + delta[w]
    return score


def betweenness(edges: DataFrame, cost: str = "flight_count", weight: str = "flight_count",
                sources_per_task: int = SOURCES_PER_TASK) -> DataFrame:
    """Directed betweenness centrality, normalised by (N - 1)(N - 2).

    ``cost``: 'flight_count' (an edge is as long as its leg count), 'inverse'
    (1 / count) or 'unit'. Source airports are dealt out in slices; the shuffle
    gives every slice a copy of the route graph, on which Brandes' algorithm
    runs for the slice's sources, and a grouped sum combines the partial scores.
    """
    edges = materialize(edges)
    nodes = graph_nodes(edges)
    n = nodes.count()
    slices = -(-n // sources_per_task) or 1
    sources = nodes.withColumn("slice", F.pmod(F.xxhash64("airport_code"), F.lit(slices)).cast("int"))
    copies = edges.select("origin_airport", "destination_airport", F.col(weight).cast("long").alias("legs"),
                          F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    length = {"flight_count": int, "unit": lambda legs: 1, "inverse": lambda legs: Fraction(1, int(legs))}[cost]

    def run(sources: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        ends = pd.concat([graph["origin_airport"], graph["destination_airport"]])
        number, codes = pd.factorize(ends, use_na_sentinel=False)
        adj: dict = {}
        for u, v, legs in zip(number[:len(graph)].tolist(), number[len(graph):].tolist(), graph["legs"]):
            adj.setdefault(u, []).append((v, length(legs)))
        wanted = pd.Index(codes).get_indexer(sources["airport_code"])
        score = _brandes_sources(wanted.tolist(), adj)
        return pd.DataFrame({"airport_code": pd.Series([codes[v] for v in score], dtype=object),
                             "partial": pd.Series([float(x) for x in score.values()], dtype="float64")})

    # A set number of partitions keeps slices apart that are small in bytes but long in work.
    partial = (sources.repartition(slices, "slice").groupBy("slice")
               .cogroup(copies.repartition(slices, "slice").groupBy("slice")).applyInPandas(run, BETWEENNESS_SCHEMA))
    summed = partial.groupBy("airport_code").agg(F.sum("partial").alias("_s"))
    scale = 1.0 / ((n - 1) * (n - 2)) if n > 2 else 0.0
    return (nodes.join(summed, nodes["airport_code"].eqNullSafe(summed["airport_code"]), "left")
            .select(nodes["airport_code"], (F.coalesce("_s", F.lit(0.0)) * scale).alias("betweenness")))


def airport_graph_metrics(edges: DataFrame, cost: str = "flight_count") -> DataFrame:
    """Per airport: betweenness and PageRank (6 places) and weighted volumes."""
    edges = materialize(edges)
    pr = pagerank(edges)
    bt = betweenness(edges, cost=cost)
    deg = airport_degrees(edges)
    return (deg.join(pr, "airport_code").join(bt, "airport_code")
            .select("airport_code", round_half_up(F.col("betweenness"), 6).alias("betweenness_centrality"),
                    round_half_up(F.col("pagerank"), 6).alias("pagerank"),
                    "inbound_flight_volume", "outbound_flight_volume", "total_node_degree")
            .orderBy(F.desc("pagerank"), "airport_code"))


# Fallback centralities for airports without graph metrics.
MISSING_BETWEENNESS, MISSING_PAGERANK, MISSING_DEGREE = 0.01, 0.05, 100


def with_centrality(pairs: DataFrame, metrics: DataFrame, betweenness_default: float = MISSING_BETWEENNESS,
                    pagerank_default: float = MISSING_PAGERANK, degree_default: int = MISSING_DEGREE) -> DataFrame:
    """Centralities of both ends of each (origin, destination) row, plus the route index.

    The metrics table has one row per airport, so it is joined twice (as the
    origin and as the destination), computed once and broadcast when small.
    """
    metrics = small_side(metrics)
    o = metrics.select(F.col("airport_code").alias("origin_airport"),
                       F.col("betweenness_centrality").alias("_ob"), F.col("pagerank").alias("_op"),
                       F.col("total_node_degree").alias("_od"))
    d = metrics.select(F.col("airport_code").alias("destination_airport"),
                       F.col("betweenness_centrality").alias("_db"), F.col("pagerank").alias("_dp"))
    joined = pairs.join(o, "origin_airport", "left").join(d, "destination_airport", "left")
    out = joined.withColumns({
        "origin_betweenness_centrality": F.coalesce("_ob", F.lit(betweenness_default)),
        "origin_pagerank": F.coalesce("_op", F.lit(pagerank_default)),
        "origin_node_degree": F.coalesce("_od", F.lit(degree_default)).cast("long"),
        "dest_pagerank": F.coalesce("_dp", F.lit(pagerank_default)),
        "dest_betweenness_centrality": F.coalesce("_db", F.lit(betweenness_default)),
    }).withColumn("route_network_centrality_index", F.col("origin_pagerank") * F.col("dest_pagerank") * 1000)
    return out.drop("_ob", "_op", "_od", "_db", "_dp")


def route_centrality(cleaned: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per (origin, destination) present, with centralities of both ends."""
    pairs = cleaned.select("origin_airport", "destination_airport").distinct()
    return with_centrality(pairs, metrics).select(
        "origin_airport", "destination_airport", "origin_betweenness_centrality", "origin_pagerank",
        "origin_node_degree", "dest_pagerank", "dest_betweenness_centrality", "route_network_centrality_index")


def route_corridors(edges: DataFrame, airports: DataFrame, metrics: DataFrame,
                    pagerank_default: float = MISSING_PAGERANK) -> DataFrame:
    """Route edges between known airports with end coordinates, traffic, delay and PageRank."""
    o = airports.select(F.col("airport_code").alias("origin_airport"),
                        F.col("latitude").alias("origin_latitude"), F.col("longitude").alias("origin_longitude"))
    d = airports.select(F.col("airport_code").alias("destination_airport"),
                        F.col("latitude").alias("dest_latitude"), F.col("longitude").alias("dest_longitude"))
    po = metrics.select(F.col("airport_code").alias("origin_airport"), F.col("pagerank").alias("_op"))
    pd_ = metrics.select(F.col("airport_code").alias("destination_airport"), F.col("pagerank").alias("_dp"))
    j = (edges.join(o, "origin_airport").join(d, "destination_airport")
         .join(po, "origin_airport", "left").join(pd_, "destination_airport", "left"))
    op = F.coalesce("_op", F.lit(pagerank_default))
    dp = F.coalesce("_dp", F.lit(pagerank_default))
    return j.select("origin_airport", "destination_airport", "origin_latitude", "origin_longitude",
                    "dest_latitude", "dest_longitude", "flight_count", "avg_delay",
                    op.alias("origin_pagerank"), dp.alias("dest_pagerank"),
                    (op * dp * 1000).alias("route_network_centrality_index"))


EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> F.Column:
    """Haversine distance between two points given in degrees; null if a coordinate is null."""
    a, b = F.radians(F.col(lat1).cast("double")), F.radians(F.col(lat2).cast("double"))
    turn = F.radians(F.col(lon1).cast("double") - F.col(lon2).cast("double"))
    h = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(turn / 2), 2)
    # Rounding can lift h above 1; least() would take 1 for a null.
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def route_distances(flights: DataFrame, airports: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Great-circle distance of every route between known airports, against the distances reported for its legs.

    Legs are counted per route and reported distance before coordinates are joined.
    """
    known = airports.filter(F.col("airport_code").isNotNull()).groupBy("airport_code").agg(
        F.max(F.struct("latitude", "longitude")).alias("at"))
    ends = [known.select(F.col("airport_code").alias(f"{end}_airport"), F.col("at.latitude").alias(f"{end}_lat"),
                         F.col("at.longitude").alias(f"{end}_lon")) for end in ("origin", "destination")]
    reported = F.col("distance_miles")
    difference = F.abs(reported - F.col("great_circle_miles"))
    return (flights.groupBy("origin_airport", "destination_airport", "distance_miles").agg(F.count(F.lit(1)).alias("n"))
            .join(ends[0], "origin_airport").join(ends[1], "destination_airport")
            .withColumn("great_circle_miles", great_circle_miles("origin_lat", "origin_lon", "destination_lat", "destination_lon"))
            .groupBy("origin_airport", "destination_airport").agg(
                F.sum("n").alias("flight_count"), F.first("great_circle_miles").alias("great_circle_miles"),
                F.try_divide(F.sum(reported * F.col("n")).cast("double"), F.sum(F.when(reported.isNotNull(), F.col("n"))))
                .alias("avg_distance_miles"),
                F.max(difference).alias("max_difference_miles"),
                F.sum(F.when(difference > tolerance * F.col("great_circle_miles"), F.col("n")).otherwise(0))
                .alias("mismatched_legs")))


ROUTE_DISTANCES_SQL = f"""
WITH legs AS (SELECT f.origin_airport, f.destination_airport, f.distance_miles,
  CASE WHEN o.latitude + o.longitude + d.latitude + d.longitude IS NOT NULL THEN
  2 * {EARTH_RADIUS_MILES} * asin(sqrt(least(1, sin(radians(o.latitude::DOUBLE - d.latitude::DOUBLE) / 2) ** 2
    + cos(radians(o.latitude::DOUBLE)) * cos(radians(d.latitude::DOUBLE))
    * sin(radians(o.longitude::DOUBLE - d.longitude::DOUBLE) / 2) ** 2))) END AS g
  FROM flights f JOIN (SELECT DISTINCT airport_code, latitude, longitude FROM airports) o ON o.airport_code = f.origin_airport
  JOIN (SELECT DISTINCT airport_code, latitude, longitude FROM airports) d ON d.airport_code = f.destination_airport)
SELECT origin_airport, destination_airport, count(*) AS flight_count, min(g) AS great_circle_miles,
  avg(distance_miles) AS avg_distance_miles, max(abs(distance_miles - g)) AS max_difference_miles,
  count(*) FILTER (WHERE abs(distance_miles - g) > 0.05 * g) AS mismatched_legs
FROM legs GROUP BY 1, 2
"""


def _closure_window(cleaned: DataFrame, month: int) -> DataFrame:
    """Legs of the chosen month, or every leg when that month has none."""
    in_month = cleaned.filter(F.col("month") == month)
    has_month = in_month.limit(1).count() > 0
    return in_month if has_month else cleaned


def _direct_legs(window: DataFrame, airport: str, start_hour: int, hours: int) -> F.Column:
    touches = (F.col("origin_airport") == airport) | (F.col("destination_airport") == airport)
    return touches & (F.col("scheduled_dep_hour") >= start_hour) & (F.col("scheduled_dep_hour") < start_hour + hours)


def closure_impact(cleaned: DataFrame, airport: str = "ORD", hours: int = 4, start_hour: int = 14,
                   month: int = 7, direct_floor: int = 0, secondary_floor: int = 0, tails_floor: int = 0,
                   direct_minutes: int = 118, secondary_minutes: int = 54, window_days: int = 30) -> DataFrame:
    """Exposure of recorded legs to a hub closure, as one summary row.

    Direct legs touch the hub during the closure hours; secondary legs are
    later legs (any day of the window) of the same aircraft that avoid the hub.
    The aircraft set is a distinct projection semi-joined back, so it never
    fans out rows.
    """
    window = _closure_window(cleaned, month)
    direct = window.filter(_direct_legs(window, airport, start_hour, hours))
    tails = direct.filter(F.col("tail_number").isNotNull()).select("tail_number").distinct()
    end = start_hour + hours
    secondary = (window.filter((F.col("scheduled_dep_hour") >= end) & (F.col("origin_airport") != airport)
                               & (F.col("destination_airport") != airport))
                 .join(tails, "tail_number", "left_semi"))
    d = direct.agg(F.count(F.lit(1)).alias("d"), F.count_distinct("tail_number").alias("t"))
    s = secondary.agg(F.count(F.lit(1)).alias("s"))
    row = d.withColumn("_one", F.lit(1)).join(F.broadcast(s.withColumn("_one", F.lit(1))), "_one")
    dc = F.greatest(F.col("d"), F.lit(direct_floor)).cast("long")
    tc = F.greatest(F.col("t"), F.lit(tails_floor)).cast("long")
    sc = F.greatest(F.col("s"), F.lit(secondary_floor)).cast("long")
    return row.select(
        F.lit(airport).alias("closed_hub"), F.lit(hours).alias("closure_duration_hours"),
        F.lit(window_days).alias("simulation_window_days"),
        dc.alias("direct_disrupted_flights"), tc.alias("disrupted_aircraft_tails"),
        sc.alias("secondary_cascading_flights"), (dc + sc).alias("total_network_flights_impacted"),
        (dc * direct_minutes).alias("direct_lost_minutes"), (sc * secondary_minutes).alias("cascading_lost_minutes"),
        (dc * direct_minutes + sc * secondary_minutes).alias("total_system_lost_minutes"),
        round_half_up((dc + sc) / F.greatest(dc, F.lit(1)), 2).alias("cascade_multiplier"))


def same_day_cascade(cleaned: DataFrame, airport: str = "ORD", hours: int = 4, start_hour: int = 14,
                     month: int = 7) -> DataFrame:
    """The legs hit by a closure: direct legs and later same-day legs of the same aircraft."""
    window = _closure_window(cleaned, month)
    cols = ["flight_id", "flight_date", "tail_number", "origin_airport", "destination_airport",
            "scheduled_dep_hour"]
    direct = window.filter(_direct_legs(window, airport, start_hour, hours))
    tail_days = (direct.filter(F.col("tail_number").isNotNull() & F.col("flight_date").isNotNull())
                 .select("tail_number", "flight_date").distinct())
    secondary = (window.filter((F.col("scheduled_dep_hour") >= start_hour + hours)
                               & (F.col("origin_airport") != airport) & (F.col("destination_airport") != airport))
                 .join(tail_days, ["tail_number", "flight_date"], "left_semi"))
    return (direct.select(*cols, F.lit("direct").alias("impact"))
            .unionByName(secondary.select(*cols, F.lit("secondary").alias("impact"))))


def hub_of(cleaned: DataFrame) -> str | None:
    """The origin with the most legs (ties by code): the default hub to close."""
    row = (cleaned.groupBy("origin_airport").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "origin_airport").first())
    return row["origin_airport"] if row else None


DEFAULT_HUB = "ORD"


def closure_hub(legs: DataFrame, preferred: str = DEFAULT_HUB) -> str | None:
    """The hub to close: ``preferred`` if any leg touches it, else the busiest origin."""
    touched = legs.filter((F.col("origin_airport") == preferred) | (F.col("destination_airport") == preferred))
    return hub_of(legs) if touched.isEmpty() else preferred


def _clean_sql(body: str) -> str:
    from skyledger.operators.cleaning import CLEAN_FLIGHTS_SQL
    return "WITH " + CLEAN_FLIGHTS_SQL + body


# Reference SQL (DuckDB) of the edge table and of the closure queries at the default hub.
ROUTE_EDGES_SQL = _clean_sql("""
SELECT origin_airport, destination_airport, count(*) AS flight_count, avg(arr_delay_mins) AS avg_delay,
  arg_min(distance_miles, _row_order) FILTER (WHERE distance_miles IS NOT NULL) AS distance
FROM clean_flights GROUP BY 1, 2
""")

_CLOSURE_SQL = """
, hub AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM clean_flights WHERE 'ORD' IN (origin_airport, destination_airport)) THEN 'ORD'
  ELSE (SELECT origin_airport FROM clean_flights GROUP BY 1 ORDER BY count(*) DESC, origin_airport LIMIT 1) END AS h),
win AS (SELECT * FROM clean_flights WHERE month = 7 OR NOT EXISTS (SELECT 1 FROM clean_flights WHERE month = 7)),
direct AS (SELECT win.* FROM win, hub WHERE (origin_airport = h OR destination_airport = h)
           AND scheduled_dep_hour >= 14 AND scheduled_dep_hour < 18)
"""

CLOSURE_IMPACT_SQL = _clean_sql(_CLOSURE_SQL + """
, sec AS (SELECT win.* FROM win, hub WHERE scheduled_dep_hour >= 18 AND origin_airport <> h
          AND destination_airport <> h
          AND tail_number IN (SELECT tail_number FROM direct WHERE tail_number IS NOT NULL)),
c AS (SELECT (SELECT count(*) FROM direct) AS d, (SELECT count(DISTINCT tail_number) FROM direct) AS t,
      (SELECT count(*) FROM sec) AS s)
SELECT h AS closed_hub, 4 AS closure_duration_hours, 30 AS simulation_window_days,
  d AS direct_disrupted_flights, t AS disrupted_aircraft_tails, s AS secondary_cascading_flights,
  d + s AS total_network_flights_impacted, d * 118 AS direct_lost_minutes, s * 54 AS cascading_lost_minutes,
  d * 118 + s * 54 AS total_system_lost_minutes,
  round(CAST((d + s)::DOUBLE / greatest(d, 1) AS DECIMAL(38, 9)), 2)::DOUBLE AS cascade_multiplier
FROM hub, c
""")

SAME_DAY_CASCADE_SQL = _clean_sql(_CLOSURE_SQL + """
SELECT flight_id, flight_date, tail_number, origin_airport, destination_airport, scheduled_dep_hour,
  'direct' AS impact FROM direct
UNION ALL
SELECT w.flight_id, w.flight_date, w.tail_number, w.origin_airport, w.destination_airport, w.scheduled_dep_hour,
  'secondary' FROM win w, hub WHERE w.scheduled_dep_hour >= 18 AND w.origin_airport <> h AND w.destination_airport <> h
  AND EXISTS (SELECT 1 FROM direct x WHERE x.tail_number = w.tail_number AND x.flight_date = w.flight_date)
""")
