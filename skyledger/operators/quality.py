"""Data quality and profiling: null rates, domain rules, key checks, the
validation gate, orphan keys, required columns, profiles and previews.

Checks over one table are computed in a single aggregate pass and unpivoted
into one row per check, so a gate over N columns costs one scan, not N.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.columns import count_if, parse_date, parse_timestamp, values_digest
from skyledger.functions.sql import dt, ts
from skyledger.sources.schemas import FOREIGN_KEYS
from skyledger.sources.tables import ROW_ORDER

log = logging.getLogger(__name__)

# Share of missing values above which a column is flagged.
NULL_RATIO_LIMIT = 0.05


def _missing(df: DataFrame, name: str) -> F.Column:
    """Null, or NaN for floating columns."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_null_rates(df: DataFrame, limit: float = NULL_RATIO_LIMIT) -> DataFrame:
    """One row per column: null (or NaN) count, ratio, and flag above ``limit``."""
    cols = [c for c in df.columns if c != ROW_ORDER]
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("null_count"))
                     for i, c in enumerate(cols)])
    ratio = F.try_divide(F.col("null_count").cast("double"), F.col("_n"))
    return (agg.select("_n", F.inline(rows))
            .select("column_name", "null_count", ratio.alias("null_ratio"),
                    (ratio > limit).alias("flagged")))


def column_null_rates_sql(table: str, columns: list[str], double_columns: set[str]) -> str:
    parts = []
    for c in columns:
        miss = f"{c} IS NULL" + (f" OR isnan({c})" if c in double_columns else "")
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {miss}) AS null_count, "
                     f"count(*) FILTER (WHERE {miss})::DOUBLE / NULLIF(count(*), 0) AS null_ratio, "
                     f"count(*) FILTER (WHERE {miss})::DOUBLE / NULLIF(count(*), 0) > 0.05 AS flagged "
                     f"FROM {table}")
    return "\nUNION ALL ".join(parts)


def domain_bounds_raw(flights: DataFrame) -> DataFrame:
    """Violations of value-domain rules on raw flight rows, with their ratio."""
    dep, arr = parse_timestamp("crs_dep_time"), parse_timestamp("crs_arr_time")
    fdate = parse_date("flight_date")
    rules = {
        "cancelled_flag_domain": ~F.coalesce(F.col("cancelled_flag").isin(0, 1), F.lit(False)),
        "diversion_flag_domain": ~F.coalesce(F.col("diversion_flag").isin(0, 1), F.lit(False)),
        "distance_nonnegative": F.coalesce(F.col("distance_miles") < 0, F.lit(True)),
        "air_time_nonnegative": F.coalesce(F.col("air_time_mins") < 0, F.lit(False)),
        "crs_dep_parses": dep.isNull(),
        "crs_arr_parses": arr.isNull(),
        "arrival_after_departure": dep.isNotNull() & arr.isNotNull() & (arr <= dep),
        "date_matches_departure": (dep.isNotNull() & fdate.isNotNull()
                                   & (F.to_date(dep) != fdate)),
    }
    agg = flights.agg(F.count(F.lit(1)).alias("_n"),
                      *[count_if(cond).alias(name) for name, cond in rules.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in rules])
    return (agg.select("_n", F.inline(rows))
            .select("rule", "violations",
                    F.try_divide(F.col("violations").cast("double"), F.col("_n")).alias("ratio")))


DOMAIN_BOUNDS_RAW_SQL = f"""
WITH p AS (SELECT *, {ts('crs_dep_time')} AS dep, {ts('crs_arr_time')} AS arr, {dt('flight_date')} AS fd
           FROM flights),
c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE NOT coalesce(cancelled_flag IN (0, 1), false)) AS a,
  count(*) FILTER (WHERE NOT coalesce(diversion_flag IN (0, 1), false)) AS b,
  count(*) FILTER (WHERE coalesce(distance_miles < 0, true)) AS c,
  count(*) FILTER (WHERE air_time_mins < 0) AS d,
  count(*) FILTER (WHERE dep IS NULL) AS e,
  count(*) FILTER (WHERE arr IS NULL) AS f,
  count(*) FILTER (WHERE dep IS NOT NULL AND arr IS NOT NULL AND arr <= dep) AS g,
  count(*) FILTER (WHERE dep IS NOT NULL AND fd IS NOT NULL AND CAST(dep AS DATE) <> fd) AS h
  FROM p)
SELECT 'cancelled_flag_domain' AS rule, a AS violations, a::DOUBLE / n AS ratio FROM c
UNION ALL SELECT 'diversion_flag_domain', b, b::DOUBLE / n FROM c
UNION ALL SELECT 'distance_nonnegative', c, c::DOUBLE / n FROM c
UNION ALL SELECT 'air_time_nonnegative', d, d::DOUBLE / n FROM c
UNION ALL SELECT 'crs_dep_parses', e, e::DOUBLE / n FROM c
UNION ALL SELECT 'crs_arr_parses', f, f::DOUBLE / n FROM c
UNION ALL SELECT 'arrival_after_departure', g, g::DOUBLE / n FROM c
UNION ALL SELECT 'date_matches_departure', h, h::DOUBLE / n FROM c
"""

# Domain rules of the cleaned table; a null value fails its rule.
CLEANED_DOMAIN_RULES = {
    "distance_miles": lambda c: c >= 0,
    "month": lambda c: c.between(1, 12),
    "day_of_week": lambda c: c.between(0, 6),
    "scheduled_dep_hour": lambda c: c.between(0, 23),
}


def validate_cleaned_flights(cleaned: DataFrame, limit: float = NULL_RATIO_LIMIT,
                             key: str = "flight_id") -> DataFrame:
    """Quality gate over the cleaned table, as one row per check plus the verdict.

    Null-rate checks only warn; domain and primary-key checks block. The
    counters come from one aggregate and the distinct keys from another over
    the key alone, so that only keys are shuffled.
    """
    if key not in cleaned.columns:
        raise ValueError(f"primary key column {key!r} is missing")
    cols = [c for c in cleaned.columns if c != ROW_ORDER]
    n = F.count(F.lit(1)).alias("_n")
    nulls = [count_if(_missing(cleaned, c)).alias(f"_m{i}") for i, c in enumerate(cols)]
    domains = [count_if(~F.coalesce(rule(F.col(c)), F.lit(False))).alias(f"_d_{c}")
               for c, rule in CLEANED_DOMAIN_RULES.items()]
    distinct = (F.count_distinct(F.col(key))
                + F.max(F.col(key).isNull().cast("int"))).alias("_distinct")
    one = F.lit(1).alias("_one")
    agg = (cleaned.agg(n, *nulls, *domains).withColumn("_one", one)
           .join(F.broadcast(cleaned.select(key).agg(distinct).withColumn("_one", one)), "_one"))  # one row each
    pk_violations = F.col("_n") - F.coalesce(F.col("_distinct"), F.lit(0))
    blocking_failed = sum((F.col(f"_d_{c}") > 0).cast("long") for c in CLEANED_DOMAIN_RULES) \
        + (pk_violations > 0).cast("long")
    def entry(check, column, violations, blocking, is_gate=False):
        return F.struct(F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name"),
                        violations.cast("long").alias("violations"), F.lit(blocking).alias("blocking"),
                        F.lit(is_gate).alias("_gate"))

    entries = ([entry("null_rate", c, F.col(f"_m{i}"), False) for i, c in enumerate(cols)]
               + [entry("domain", c, F.col(f"_d_{c}"), True) for c in CLEANED_DOMAIN_RULES]
               + [entry("primary_key", key, pk_violations, True),
                  entry("gate", None, blocking_failed, True, True)])
    checks = agg.select("_n", F.inline(F.array(*entries)))
    ratio = F.when(~F.col("_gate"), F.try_divide(F.col("violations").cast("double"), F.col("_n")))
    return checks.select(
        "check_name", "column_name", "violations", ratio.alias("ratio"), "blocking",
        F.when(F.col("blocking"), F.col("violations") == 0)
        .otherwise(F.coalesce(ratio <= limit, F.lit(True))).alias("passed"))


def gate_passed(report_rows: list) -> bool:
    """Read the verdict from collected validation rows; log failed warnings."""
    passed = True
    for row in report_rows:
        if row["check_name"] == "gate":
            passed = bool(row["passed"])
        elif not row["passed"] and not row["blocking"]:
            log.warning("null-rate check failed for %s: ratio %.4f", row["column_name"], row["ratio"])
        elif not row["passed"]:
            log.error("blocking check %s(%s) failed with %d violations",
                      row["check_name"], row["column_name"], row["violations"])
    return passed


def mart_column_tests(mart: DataFrame, key: str = "flight_id", flag: str = "is_cancelled") -> DataFrame:
    """Three column tests on the mart: key unique, key not null, flag in {0, 1}."""
    per_key = mart.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    unique = per_key.agg(count_if(F.col("c") > 1).alias("failures")).select(
        F.lit("unique").alias("test_name"), F.lit(key).alias("column_name"), "failures")
    not_null = mart.agg(count_if(F.col(key).isNull()).alias("failures")).select(
        F.lit("not_null").alias("test_name"), F.lit(key).alias("column_name"), "failures")
    accepted = (mart.filter(F.col(flag).isNotNull() & ~F.col(flag).isin(0, 1))
                .agg(F.count_distinct(flag).alias("failures"))
                .select(F.lit("accepted_values").alias("test_name"), F.lit(flag).alias("column_name"),
                        "failures"))
    return (unique.unionByName(not_null).unionByName(accepted)
            .select("test_name", "column_name", F.col("failures").cast("long"),
                    F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")))


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct values of each declared foreign key with no parent row.

    Each child is first reduced to (key, rows) by a partial aggregate, then
    anti-joined to the distinct parent keys; only distinct keys travel.
    """
    parts = []
    for child, key, parent, parent_key in FOREIGN_KEYS:
        keys = (tables[child].filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k"))
                .agg(F.count(F.lit(1)).alias("_rows")))
        parents = tables[parent].select(F.col(parent_key).alias("_k")).distinct()
        orphans = keys.join(parents, "_k", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                                 F.count(F.lit(1)).alias("orphan_values"))
                     .select(F.lit(child).alias("child_table"), F.lit(key).alias("key_column"),
                             F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{k}' AS key_column, '{p}' AS parent_table, "
    f"count(*) AS orphan_rows, count(DISTINCT {k}) AS orphan_values FROM {c} "
    f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, k, p, pk in FOREIGN_KEYS)

# Columns parsed before their not-null check, with their parser.
_PARSED_REQUIRED = {"utc_timestamp": parse_timestamp, "crs_dep_time": parse_timestamp,
                    "crs_arr_time": parse_timestamp, "flight_date": parse_date}


def required_columns_check(tables: dict[str, DataFrame], required: list[tuple[str, str]]) -> DataFrame:
    """Null rows of each declared required column (times and dates parsed first)."""
    by_table: dict[str, list[str]] = {}
    for table, column in required:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        df = tables[table]
        exprs = [count_if((_PARSED_REQUIRED[c](c) if c in _PARSED_REQUIRED else F.col(c)).isNull())
                 .alias(c) for c in columns]
        agg = df.agg(*exprs)
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("null_rows")) for c in columns]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def required_columns_sql(required: list[tuple[str, str]]) -> str:
    parsers = {"utc_timestamp": ts, "crs_dep_time": ts, "crs_arr_time": ts, "flight_date": dt}
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {parsers[c](c) if c in parsers else c} IS NULL) AS null_rows FROM {t}"
        for t, c in required)


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, non-null count, mean, sample std, min, quartiles, max.

    Quartiles are exact (linear interpolation). Spark's exact percentile keeps
    one counter per distinct value, which for these integer measures is small.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"_nn{i}"), F.avg(x).alias(f"_mean{i}"),
                 F.stddev_samp(x).alias(f"_std{i}"), F.min(x).alias(f"_min{i}"),
                 F.percentile(x, probs).alias(f"_q{i}"), F.max(x).alias(f"_max{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("non_null"),
        F.col(f"_mean{i}").alias("mean"), F.col(f"_std{i}").alias("std"), F.col(f"_min{i}").alias("min"),
        F.col(f"_q{i}")[0].alias("q25"), F.col(f"_q{i}")[1].alias("q50"), F.col(f"_q{i}")[2].alias("q75"),
        F.col(f"_max{i}").alias("max")) for i, c in enumerate(columns)])
    return agg.select(F.inline(rows))


def profile_columns_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null, avg({c}) AS mean, "
        f"stddev_samp({c}) AS std, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, "
        f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max "
        f"FROM {table}" for c in columns)


def preview(df: DataFrame, n: int = 100, order_by: str = ROW_ORDER) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (table order by default)."""
    cols = [c for c in df.columns if c != ROW_ORDER]
    return df.orderBy(order_by).limit(n).select(*cols)


def repeated_keys(df: DataFrame, key: str = "flight_id") -> DataFrame:
    """Keys on more than one row, with their row count and distinct row versions.

    Rows are first collapsed to distinct versions (all columns, null equal to
    null) with their counts, then grouped per key. A version is known by a
    128-bit digest of its values, so only keys and digests are shuffled.
    """
    versions = (df.select(key, values_digest([c for c in df.columns if c not in (key, ROW_ORDER)]).alias("_version"))
                .groupBy(key, "_version").agg(F.count(F.lit(1)).alias("_c")))
    return (versions.groupBy(key).agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("rows") > 1)
            .select(key, F.col("rows").cast("long"), F.col("versions").cast("long"),
                    (F.col("versions") > 1).alias("conflicting")))


def repeated_keys_sql(table: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (f"WITH v AS (SELECT {cols}, count(*) AS c FROM {table} GROUP BY ALL) "
            f"SELECT {key}, sum(c)::BIGINT AS rows, count(*) AS versions, count(*) > 1 AS conflicting "
            f"FROM v GROUP BY {key} HAVING sum(c) > 1")


def approx_delay_quartiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of arrival delay per airline over flown legs.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error about
    1 / accuracy), so hot airlines cost no more memory than small ones.
    """
    flown = flights.filter((F.col("cancelled_flag") == 0) & F.col("arr_delay_mins").isNotNull())
    q = F.percentile_approx("arr_delay_mins", [0.25, 0.5, 0.75], accuracy)
    return (flown.groupBy("airline_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("airline_code", "n", F.col("_q")[0].cast("int").alias("p25"),
                    F.col("_q")[1].cast("int").alias("p50"), F.col("_q")[2].cast("int").alias("p75")))


def approx_distinct_tails(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Legs and approximate distinct tails (HyperLogLog++) per origin airport."""
    return (flights.groupBy("origin_airport").agg(
        F.count(F.lit(1)).alias("legs"),
        F.approx_count_distinct("tail_number", rsd).alias("distinct_tails")))


# Exact counterpart of approx_distinct_tails, for checking its error bound.
EXACT_DISTINCT_TAILS_SQL = """
SELECT origin_airport, count(*) AS legs, count(DISTINCT tail_number) AS distinct_tails
FROM flights GROUP BY origin_airport
"""


def validate_cleaned_flights_sql(limit: float = NULL_RATIO_LIMIT) -> str:
    """Reference SQL (DuckDB) of ``validate_cleaned_flights`` over the raw tables by name."""
    from skyledger.operators.cleaning import CLEAN_FLIGHTS_SQL, CLEANED_COLUMNS

    doubles = {"temperature", "wind_speed", "visibility", "precipitation"}
    rules = {"distance_miles": "distance_miles >= 0", "month": "month BETWEEN 1 AND 12",
             "day_of_week": "day_of_week BETWEEN 0 AND 6", "scheduled_dep_hour": "scheduled_dep_hour BETWEEN 0 AND 23"}
    counts = [f"count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if c in doubles else ''}) AS m{i}"
              for i, c in enumerate(CLEANED_COLUMNS)]
    counts += [f"count(*) FILTER (WHERE NOT coalesce({rule}, false)) AS d_{c}" for c, rule in rules.items()]
    counts.append("count(DISTINCT flight_id) + max(CASE WHEN flight_id IS NULL THEN 1 ELSE 0 END) AS dist")
    rows = [f"SELECT 'null_rate' AS check_name, '{c}' AS column_name, m{i}::BIGINT AS violations, "
            f"m{i}::DOUBLE / NULLIF(n, 0) AS ratio, false AS blocking, "
            f"coalesce(m{i}::DOUBLE / NULLIF(n, 0) <= {limit}, true) AS passed FROM s"
            for i, c in enumerate(CLEANED_COLUMNS)]
    rows += [f"SELECT 'domain', '{c}', d_{c}::BIGINT, d_{c}::DOUBLE / NULLIF(n, 0), true, d_{c} = 0 FROM s"
             for c in rules]
    pk = "(n - coalesce(dist, 0))"
    rows.append(f"SELECT 'primary_key', 'flight_id', {pk}::BIGINT, {pk}::DOUBLE / NULLIF(n, 0), true, {pk} = 0 FROM s")
    failed = " + ".join([f"CASE WHEN d_{c} > 0 THEN 1 ELSE 0 END" for c in rules] + [f"CASE WHEN {pk} > 0 THEN 1 ELSE 0 END"])
    rows.append(f"SELECT 'gate', NULL, ({failed})::BIGINT, NULL::DOUBLE, true, ({failed}) = 0 FROM s")
    return ("WITH " + CLEAN_FLIGHTS_SQL + ", s AS (SELECT count(*) AS n, " + ", ".join(counts)
            + " FROM clean_flights)\n" + "\nUNION ALL ".join(rows))


VALIDATE_CLEANED_FLIGHTS_SQL = validate_cleaned_flights_sql()
