"""Daily revenue forecasts per channel, using a linear trend plus one intercept per weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.reports.sales import revenue_series

MIN_HISTORY_DAYS = 14


def forecast_revenue(daily_sales: DataFrame, weeks: int = 2) -> DataFrame:
    """Forecast revenue by least squares for the weeks after the last day of stored sales.

    With an intercept per weekday, the fit has a closed form: the slope is the within-weekday
    covariance of day and revenue divided by the within-weekday variance of day, and each weekday's
    line passes through its own means. One aggregation therefore fits all channels. A history of
    under two weeks produces no rows.
    """
    series = revenue_series(daily_sales).withColumn("t", F.unix_date("day"))
    weekday_stats = series.groupBy("channel", F.weekday("day")).agg(
        F.count("*").alias("days"),
        F.max("day").alias("last_day"),
        F.avg("t").alias("mean_t"),
        F.avg("revenue_cents").alias("mean_cents"),
        F.regr_sxy("revenue_cents", "t").alias("co_moment"),
        F.regr_sxx("revenue_cents", "t").alias("spread"),
    )
    channel_window = Window.partitionBy("channel")
    fitted = weekday_stats.withColumns(
        {
            "slope": F.try_divide(
                F.sum("co_moment").over(channel_window),
                F.sum("spread").over(channel_window),
            ),
            "history": F.sum("days").over(channel_window),
        }
    ).filter(F.col("history") >= MIN_HISTORY_DAYS)
    forecast_days = F.array(
        *(F.date_add("last_day", 7 * week) for week in range(1, weeks + 1))
    )
    prediction = F.expr("mean_cents + slope * (unix_date(day) - mean_t)")
    return fitted.withColumn("day", F.explode(forecast_days)).select(
        "channel", "day", prediction.alias("forecast_cents")
    )
