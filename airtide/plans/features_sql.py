"""DuckDB SQL for the feature queries."""

from airtide.plans.fragments_sql import TRAINING_CUTOFF

_LAGS = (1, 2, 3, 24, 48, 72, 168)
_WINDOWS = (3, 24, 168)
_SITE_COLUMNS = ["altitude_m", "station_longitude", "station_latitude"]

# Maps each horizon to its (daily, weekly) baseline lags, in hours before the origin.
BASELINE_OFFSETS = {1: (23, 167), 24: (0, 144), 72: (0, 96)}

_LOCAL_TIME = "timezone('Europe/Brussels', t)"
_CYCLE_FRACTIONS = {
    "hour": f"hour({_LOCAL_TIME}) / 24",
    "day_of_week": f"(isodow({_LOCAL_TIME}) - 1) / 7",
    "day_of_year": f"dayofyear({_LOCAL_TIME}) / 365.25",
}
_CALENDAR_EXPRS = {
    f"{cycle}_{trig_func}": f"{trig_func}(2 * pi() * {fraction})"
    for cycle, fraction in _CYCLE_FRACTIONS.items()
    for trig_func in ("sin", "cos")
} | {"is_weekend": f"(isodow({_LOCAL_TIME}) > 5)::INT"}

_HISTORY_EXPRS = {
    f"no2_lag_{hours}h": f"lag(y, {hours}) OVER station" for hours in _LAGS
} | {
    f"no2_roll_{name}_{hours}h": f"if(count(y) {frame} = {hours}, {agg_func}(y) {frame}, NULL)"
    for name, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
    for hours in _WINDOWS
    for frame in [f"OVER (station ROWS BETWEEN {hours} PRECEDING AND 1 PRECEDING)"]
}
HISTORY_COLUMNS = list(_HISTORY_EXPRS)
_NUMERIC_INPUTS = [*_SITE_COLUMNS, *_CALENDAR_EXPRS, *_HISTORY_EXPRS]


def _named(expressions: dict[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def _hourly_means_sql(value_expr: str) -> str:
    return f"""
    SELECT station_id, observed_at AS t, avg({value_expr}) AS y
    FROM no2_readings WHERE no2_ug_m3 IS NOT NULL GROUP BY ALL
    """


def _panel_sql(value_expr: str) -> str:
    return f"""
    SELECT station_id, t, t AS prediction_created_at, y,
           coalesce(station_type, 'unknown') AS station_type, altitude_m,
           longitude AS station_longitude, latitude AS station_latitude
    FROM (SELECT station_id, unnest(generate_series(min(t), max(t), INTERVAL 1 HOUR)) AS t
          FROM ({_hourly_means_sql(value_expr)}) GROUP BY station_id)
    LEFT JOIN ({_hourly_means_sql(value_expr)}) USING (station_id, t)
    LEFT JOIN stations USING (station_id)
    """


def _origins_sql(value_expr: str = "no2_ug_m3") -> str:
    """Build SQL for the features of every panel hour and horizon, including incomplete rows."""
    horizon_structs = ", ".join(
        f"""struct_pack(
            horizon_hours := {hours}, target_at := t + to_hours({hours}),
            target_no2_ug_m3 := lead(y, {hours}) OVER station,
            baseline_24h := lag(y, {daily_lag}) OVER station,
            baseline_168h := lag(y, {weekly_lag}) OVER station)"""
        for hours, (daily_lag, weekly_lag) in BASELINE_OFFSETS.items()
    )
    return f"""
    SELECT * EXCLUDE (outlooks), unnest(outlooks, recursive := true)
    FROM (SELECT *, {_named(_CALENDAR_EXPRS | _HISTORY_EXPRS)}, [{horizon_structs}] AS outlooks
          FROM ({_panel_sql(value_expr)}) WINDOW station AS (PARTITION BY station_id ORDER BY t))
    """


_KEY = "horizon_hours, station_id, prediction_created_at"
_INPUTS = ", ".join(["station_type", *_NUMERIC_INPUTS])
_HAS_COMPLETE_FEATURES = (
    f"{' + '.join(_NUMERIC_INPUTS)} + baseline_24h + baseline_168h IS NOT NULL"
)
_IS_TRAINABLE = f"{_HAS_COMPLETE_FEATURES} AND target_no2_ug_m3 IS NOT NULL"

HOURLY_MEANS = _hourly_means_sql("no2_ug_m3")

HOURLY_PANEL = f"""
SELECT station_id, prediction_created_at, y AS no2_ug_m3, station_type, {", ".join(_SITE_COLUMNS)}
FROM ({_panel_sql("no2_ug_m3")})
"""

CALENDAR_FEATURES = f"""
SELECT station_id, prediction_created_at, {_named(_CALENDAR_EXPRS)} FROM ({_panel_sql("no2_ug_m3")})
"""

HISTORY_FEATURES = f"""
SELECT station_id, prediction_created_at, {_named(_HISTORY_EXPRS)}
FROM ({_panel_sql("no2_ug_m3")}) WINDOW station AS (PARTITION BY station_id ORDER BY t)
"""

TARGETS_AND_BASELINES = f"""
SELECT {_KEY}, target_at, target_no2_ug_m3, baseline_24h, baseline_168h FROM ({_origins_sql()})
"""

FEATURE_FRAME = f"""
SELECT {_KEY}, {_INPUTS}, target_at, target_no2_ug_m3, baseline_24h, baseline_168h
FROM ({_origins_sql()}) WHERE {_IS_TRAINABLE}
"""

FEATURE_COVERAGE = f"""
SELECT horizon_hours, station_id, count(*) AS panel_hours, count(y) AS observed_hours,
       count({" + ".join(_SITE_COLUMNS)}) > 0 AS has_attributes,
       count(*) FILTER ({_IS_TRAINABLE}) AS feature_rows,
       min(t) FILTER ({_IS_TRAINABLE}) AS first_origin, max(t) FILTER ({_IS_TRAINABLE}) AS last_origin,
       feature_rows / panel_hours AS usable_share
FROM ({_origins_sql()}) GROUP BY horizon_hours, station_id
"""

LATEST_FRESH_FEATURES = f"""
SELECT {_KEY}, date_diff('hour', t, max(t) OVER (PARTITION BY horizon_hours)) AS hours_behind,
       {_INPUTS}, target_at, baseline_24h, baseline_168h
FROM ({_origins_sql()}) WHERE {_HAS_COMPLETE_FEATURES}
QUALIFY t = max(t) OVER (PARTITION BY horizon_hours, station_id) AND hours_behind <= 336
"""

_IMPUTED_COLUMNS = [*_SITE_COLUMNS, *_HISTORY_EXPRS]
_IS_TRAINING = f"prediction_created_at < {TRAINING_CUTOFF}"
_IMPUTATION_EXPRS = {
    name: f"coalesce(r.{name}, (SELECT median({name}) FROM origins WHERE {_IS_TRAINING}))"
    for name in _IMPUTED_COLUMNS
}

MEDIAN_IMPUTED_INPUTS = f"""
WITH origins AS MATERIALIZED (
    FROM ({HOURLY_PANEL}) JOIN ({HISTORY_FEATURES}) USING (station_id, prediction_created_at))
SELECT station_id, prediction_created_at, {_named(_IMPUTATION_EXPRS)},
       {" + ".join(f"(r.{name} ISNULL AND {sql} NOTNULL)::INT" for name, sql in _IMPUTATION_EXPRS.items())}
           AS filled_count
FROM origins r
"""

INDICATOR_POSITIONS = f"""
WITH panel AS MATERIALIZED ({HOURLY_PANEL}),
positions AS (
    SELECT *, (row_number() OVER (ORDER BY part, category) - 1)::INT AS place
    FROM (SELECT 1 AS part, station_id AS category FROM panel WHERE {_IS_TRAINING}
          UNION SELECT 2, station_type FROM panel WHERE {_IS_TRAINING}))
SELECT station_id, prediction_created_at, station_type,
       (SELECT count(*) FROM positions)::INT AS vector_size,
       ids.place AS station_position, kinds.place AS type_position
FROM panel
LEFT JOIN positions ids ON ids.part = 1 AND ids.category = station_id
LEFT JOIN positions kinds ON kinds.part = 2 AND kinds.category = station_type
"""


def _any_differs_sql(columns: list[str]) -> str:
    return " OR ".join(f"abs(a.{name} - b.{name}) > 0.001" for name in columns)


_PERTURBED_VALUE = f"no2_ug_m3 + 1000 * (observed_at >= {TRAINING_CUTOFF})::INT"

LEAKAGE_AUDIT = f"""
SELECT horizon_hours, CASE WHEN a.t < {TRAINING_CUTOFF} THEN 'before'
                           WHEN a.t = {TRAINING_CUTOFF} THEN 'at' ELSE 'after' END AS origin_side,
       count(*) AS row_count,
       count(*) FILTER ({_any_differs_sql(_NUMERIC_INPUTS)}) AS inputs_changed,
       count(*) FILTER ({_any_differs_sql(["baseline_24h", "baseline_168h"])}) AS baselines_changed,
       count(*) FILTER ({_any_differs_sql(["target_no2_ug_m3"])}) AS targets_changed
FROM (FROM ({_origins_sql()}) WHERE {_IS_TRAINABLE}) a JOIN ({_origins_sql(_PERTURBED_VALUE)}) b USING ({_KEY})
GROUP BY ALL
"""
