"""Rounding rules and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so digits beyond this precision are noise.
_STABLE_DECIMAL_PLACES = 9


def round_float_noise(value: Column | str) -> Column:
    """Round off floating-point error so that equal means tie when ranked."""
    return F.round(value, _STABLE_DECIMAL_PLACES)


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even, treating values within floating-point error of a midpoint as ties."""
    factor = 10**places
    scaled = value * factor
    midpoint = F.rint(scaled - 0.5) + 0.5
    is_tie = F.abs(scaled - midpoint) <= 10.0 ** (places - _STABLE_DECIMAL_PLACES)
    return F.rint(F.when(is_tie, midpoint).otherwise(scaled)) / factor


def rounded_percentage(count: Column, total: Column) -> Column:
    """Return ``100 * count / total``, rounded half to even to two decimal places.

    Uses decimal arithmetic so that rounding is exact. Returns null if ``total`` is zero.
    """
    percentage = F.try_divide(
        (count * 100).cast("decimal(18,0)"), total.cast("decimal(18,0)")
    )
    return F.bround(percentage, 2).cast("double")


def error_metric_aggregates(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return ``mae``, ``mse``, ``rmse`` and ``smape`` aggregates, ignoring rows with a null input.

    Rows where both values are zero count toward SMAPE with an error of zero.
    """
    abs_error = F.abs(actual - predicted)
    denominator = F.abs(actual) + F.abs(predicted)
    mse = F.avg(abs_error * abs_error)
    return {
        "mae": F.avg(abs_error),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "smape": 100
        * F.avg(F.when(denominator == 0, 0.0).otherwise(2 * abs_error / denominator)),
    }


def error_metric_columns(
    actual: Column, predicted: Column, *names: str
) -> list[Column]:
    """Return the named metrics from ``error_metric_aggregates`` as aliased columns for ``agg``."""
    aggregates = error_metric_aggregates(actual, predicted)
    return [aggregates[name].alias(name) for name in names]
