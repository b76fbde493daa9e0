"""Forecast the daily units added to carts for each product over a one-week horizon.

Most products sell too rarely to estimate their own weekly seasonality. Each forecast is therefore
the product's share of recent demand times the shop-wide mean demand for that weekday.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import utc_day
from tillworks.operators.carts import get_valid_adds

HORIZON_DAYS = 7
# Half-life of the exponential decay that weights historical demand.
_HALF_LIFE_DAYS = 28


def daily_demand(events: DataFrame, products: DataFrame) -> DataFrame:
    """Sum valid cart adds into ``units`` per ``product_id`` and ``day``, omitting days with none."""
    valid_adds = get_valid_adds(events, products)
    return valid_adds.groupBy("product_id", utc_day().alias("day")).agg(
        F.sum("quantity").alias("units")
    )


def last_week_start(events: DataFrame) -> date:
    """Return the start date of the log's last seven days, or an arbitrary date if it is empty."""
    last_day = events.agg(utc_day(F.max("ts"))).first()[0] or date(1970, 1, 7)
    return last_day - timedelta(days=HORIZON_DAYS - 1)


def forecast_week(demand: DataFrame, start_date: date) -> DataFrame:
    """Return a daily ``forecast`` for the week from ``start_date`` per product with prior demand."""
    history = demand.where(F.col("day") < start_date)
    decay_weight = F.pow(
        F.lit(0.5), F.datediff(F.lit(start_date), "day") / _HALF_LIFE_DAYS
    )
    weighted_units = F.sum(F.col("units") * decay_weight)

    # Build a date spine so that days with no demand are included in the means.
    date_spine = history.agg(
        F.sequence(F.min("day"), F.date_sub(F.lit(start_date), 1)).alias("days")
    )
    daily_totals = date_spine.select(F.explode("days").alias("day")).join(
        history.groupBy("day").agg(F.sum("units").alias("units")), "day", "left"
    )
    weekday_totals = (
        daily_totals.groupBy(F.weekday("day").alias("weekday"))
        .agg(
            F.zeroifnull(weighted_units).alias("units"),
            F.sum(decay_weight).alias("days"),
        )
        .orderBy("weekday")
        .collect()
    )
    total_units, total_weight = (
        sum(row[name] for row in weekday_totals) or 1.0 for name in ("units", "days")
    )
    weekday_means = {row.weekday: row.units / row.days for row in weekday_totals}

    dates = [start_date + timedelta(days=n) for n in range(HORIZON_DAYS)]
    rates = [
        weekday_means.get(day.weekday(), total_units / total_weight) / total_units
        for day in dates
    ]
    return (
        history.groupBy("product_id")
        .agg(weighted_units.alias("level"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(dates), F.lit(rates))).alias(
                "day", "rate"
            ),
        )
        .select(
            "product_id",
            "day",
            F.round(F.col("level") * F.col("rate"), 6).alias("forecast"),
        )
    )


def with_actuals(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Add each day's ``actual`` demand and the demand seven days earlier as ``week_before``."""
    lagged_demand = demand.withColumn("day", F.date_add("day", 7))
    return (
        forecasts.join(
            demand.withColumnRenamed("units", "actual"), ["product_id", "day"], "left"
        )
        .join(
            lagged_demand.withColumnRenamed("units", "week_before"),
            ["product_id", "day"],
            "left",
        )
        .fillna(0, ["actual", "week_before"])
    )


def mean_squared_errors(evaluation_df: DataFrame) -> dict[str, float | None]:
    """Return the MSE of the forecast and of the zero and seasonal naive (last week) baselines."""
    predictions = {
        "forecast": F.col("forecast"),
        "zero": F.lit(0),
        "week_before": F.col("week_before"),
    }
    mse_exprs = (
        F.avg(F.pow(F.col("actual") - prediction, 2)).alias(f"mse_{name}")
        for name, prediction in predictions.items()
    )
    return evaluation_df.agg(*mse_exprs).first().asDict()
