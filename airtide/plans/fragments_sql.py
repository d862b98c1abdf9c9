"""Shared expressions for the DuckDB SQL queries. All assume a UTC session time zone."""

RUN_TIME = "TIMESTAMPTZ '2026-02-01 00:00:00+00'"
TRAINING_CUTOFF = "TIMESTAMPTZ '2025-12-01 00:00:00+00'"
LOAD_CUTOFF = "TIMESTAMPTZ '2025-12-15 00:00:00+00'"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a string as a finite double, or null if invalid."""
    pattern = rf"^{_WHITESPACE_PATTERN}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}*$"
    value = f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_int_sql(expr: str) -> str:
    """Build SQL that parses a string as a 32-bit integer, or null if invalid or fractional."""
    return f"CASE WHEN {parse_number_sql(expr)} % 1 = 0 THEN TRY_CAST({parse_number_sql(expr)} AS INTEGER) END"


def parse_local_time_sql(expr: str) -> str:
    """Build SQL that parses a yyyy-MM-ddTHH:mm string as a timestamp, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}"
    parsed = f"try_strptime({expr}, '%Y-%m-%dT%H:%M')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def smape_sql(actual: str, predicted: str) -> str:
    """Build SQL for the symmetric mean absolute percentage error (sMAPE)."""
    denominator = f"(abs({actual}) + abs({predicted}))"
    return f"100 * avg(if({denominator} = 0, 0, 2 * abs({actual} - {predicted}) / {denominator}))"


def pair_statistics_sql(
    table: str, pairs: list[tuple[str, str]], group_by: str = ""
) -> str:
    """Build SQL for pairwise counts, correlations and least-squares fits, optionally grouped."""
    group_key = f"{group_by}," if group_by else ""
    selects = [f"""
        SELECT {group_key} '{x}' AS x_name, '{y}' AS y_name, count({x} + {y}) AS pair_count,
               count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1 AS x_varies,
               count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1 AS y_varies,
               CASE WHEN x_varies AND y_varies THEN corr({x}, {y}) END AS correlation,
               CASE WHEN x_varies THEN regr_slope({y}, {x}) END AS slope,
               CASE WHEN x_varies THEN regr_intercept({y}, {x}) END AS intercept
        FROM {table} {f"GROUP BY {group_by}" if group_by else ""}
        """ for x, y in pairs]
    return " UNION ALL ".join(selects)
