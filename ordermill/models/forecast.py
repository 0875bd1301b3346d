"""Daily order volume forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from ordermill.functions.numbers import share, total
from ordermill.storage.scratch import materialize

_LEVEL_WEEKS = 6
_SHARE_WEEKS = 26
_SEASONAL_LAG_DAYS = 364
# Pseudo-count added to both sides of the seasonal ratio, shrinking it towards 1 at low volume.
_SEASON_PRIOR = 50


def forecast_orders(
    orders: DataFrame, group_col: str, as_of: date, days: int = 28
) -> DataFrame:
    """Forecast the ``days`` days after ``as_of`` per ``group_col``, from orders up to that date.

    The overall volume is the recent mean for the same weekday, scaled by a seasonal factor from the
    same weeks a year earlier. Each group gets its share of that, measured over a longer window
    because groups are noisier than the total. The forecast is the median of a Poisson distribution
    with that mean, which minimises the absolute error.

    Returns:
        ``group_col``, ``forecast_date`` and ``forecast_orders``; for backtesting, also
        ``actual_orders`` and the ``baseline_orders`` of the same weekday in the last observed week.
    """
    if not 0 < days <= _SEASONAL_LAG_DAYS:
        raise ValueError(f"days must be between 1 and {_SEASONAL_LAG_DAYS}")
    day = col("day")
    daily_counts = materialize(
        orders.groupBy(
            group_col, datediff("order_date", lit(as_of)).alias("day")
        ).count()
    )
    history = daily_counts.filter(day <= 0).withColumn("weekday", pmod(day, 7))

    level_days = 7 * _LEVEL_WEEKS
    levels = history.groupBy("weekday").agg(
        (_orders_in_window(level_days) / _LEVEL_WEEKS).alias("level")
    )
    year_ago = _orders_in_window(level_days, -_SEASONAL_LAG_DAYS) * days / level_days
    seasonality = (
        _orders_in_window(days, days - _SEASONAL_LAG_DAYS) + _SEASON_PRIOR
    ) / (year_ago + _SEASON_PRIOR)
    weight = _orders_in_window(7 * _SHARE_WEEKS)
    scale = history.agg(
        share(when(year_ago > 0, seasonality).otherwise(1.0), weight)
    ).scalar()

    last_week = history.filter(day > -7).select(
        group_col, "weekday", col("count").alias("baseline")
    )
    mean = zeroifnull("level") * col("weight") * scale
    return (
        history.groupBy(group_col)
        .agg(weight.alias("weight"))
        .withColumn("day", explode(sequence(lit(1), lit(days))))
        .withColumn("weekday", pmod(day, 7))
        .join(levels, "weekday", "left")
        .join(last_week, [group_col, "weekday"], "left")
        .join(daily_counts, [group_col, "day"], "left")
        .select(
            group_col,
            date_add(lit(as_of), day).alias("forecast_date"),
            floor(mean + 1 / 3).cast("double").alias("forecast_orders"),
            zeroifnull("count").alias("actual_orders"),
            zeroifnull("baseline").alias("baseline_orders"),
        )
    )


def _orders_in_window(days: int, end_day: int = 0) -> Column:
    """Sum the order counts over a window of ``days`` days ending at ``end_day``, inclusive."""
    return total(when(col("day").between(end_day - days + 1, end_day), col("count")))
