"""Sales and customer metrics, computed from the feed's current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.queries import sql
from varve.reports import customers, sales
from varve.sources.feed import Feed
from varve.sources.workspace import materialize


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue, cancellations and returns by business day and channel."""
    return sales.daily_sales(Feed(spark, data_dir).current("orders"))


DAILY_SALES_SQL = f"SELECT * FROM {sql.daily_sales(sql.ORDERS)}"


def latest_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent rows of daily sales."""
    return sales.latest_daily_sales(daily_sales(spark, data_dir))


LATEST_DAILY_SALES_SQL = f"""
    SELECT row_number() OVER (ORDER BY day DESC, channel NULLS LAST)::INT AS position, *
    FROM ({DAILY_SALES_SQL}) QUALIFY position <= 5
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and channel, with all subtotals and exact distinct buyer counts."""
    return sales.sales_rollup(Feed(spark, data_dir).current("orders"))


SALES_ROLLUP_SQL = f"""
    SELECT ['month_channel', 'month', 'channel', 'total'][grouping(month, channel) + 1] AS level,
           month, channel, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
           {sql.REVENUE} AS revenue_cents, count(*) FILTER (status = 'canceled') AS canceled,
           count(*) FILTER (status = 'returned') AS returned
    FROM (SELECT *, {sql.ORDER_MONTH} AS month FROM {sql.ORDERS})
    GROUP BY CUBE (month, channel) HAVING count(*) > 0
"""


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's revenue for every day, with trailing-week and month-to-date totals."""
    return sales.rolling_revenue(materialize(daily_sales(spark, data_dir)))


ROLLING_REVENUE_SQL = f"""
    WITH daily AS ({DAILY_SALES_SQL}),
    grid AS (
        FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
              FROM daily),
             (SELECT DISTINCT channel FROM daily))
    SELECT g.day, g.channel, {sql.total("d.revenue_cents", "d.day = g.day")} AS revenue_cents,
           {sql.total("d.revenue_cents", "d.day > g.day - 7")} AS week_cents,
           {sql.total("d.revenue_cents", "d.day >= date_trunc('month', g.day)")}
               AS month_to_date_cents
    FROM grid g LEFT JOIN daily d ON d.channel IS NOT DISTINCT FROM g.channel AND d.day <= g.day
    GROUP BY g.day, g.channel
"""


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median, p95 and maximum delivery times per month and channel."""
    return sales.delivery_times(Feed(spark, data_dir).current("orders"))


DELIVERY_TIMES_SQL = f"""
    SELECT month, channel, n AS deliveries, times[(n * 50 + 99) // 100] AS median_seconds,
           times[(n * 95 + 99) // 100] AS p95_seconds, times[n] AS max_seconds
    FROM (SELECT {sql.ORDER_MONTH} AS month, channel, count(*) AS n,
                 list_sort(list((epoch_us(delivered_at) - epoch_us(ordered_at)) // 1000000)) times
          FROM {sql.ORDERS} WHERE delivered_at >= ordered_at GROUP BY ALL)
"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, return count and lifetime revenue per customer."""
    feed = Feed(spark, data_dir)
    return customers.customer_value(feed.current("orders"), feed.current("customers"))


CUSTOMER_VALUE_SQL = f"""
    SELECT customer_id, {sql.day("signup_at")} AS signup_day, count(order_id) AS orders,
           count(*) FILTER (status = 'returned') AS returned, {sql.REVENUE} AS revenue_cents,
           min({sql.ORDER_DAY}) AS first_order_day, max({sql.ORDER_DAY}) AS last_order_day
    FROM {sql.CUSTOMERS} LEFT JOIN {sql.ORDERS} USING (customer_id) GROUP BY ALL
"""


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer counts and revenue by signup cohort and months since signup."""
    feed = Feed(spark, data_dir)
    return customers.signup_cohorts(feed.current("orders"), feed.current("customers"))


SIGNUP_COHORTS_SQL = f"""
    WITH members AS (
        SELECT customer_id, {sql.day("signup_at")} AS signup_day,
               count(*) OVER (PARTITION BY {sql.month("signup_at")}) AS cohort_size
        FROM {sql.CUSTOMERS})
    SELECT strftime(signup_day, '%Y-%m') AS cohort_month,
           date_diff('month', signup_day, {sql.ORDER_DAY})::INT AS months_after, cohort_size,
           count(DISTINCT customer_id) AS buyers,
           count(DISTINCT customer_id) / cohort_size AS buyer_share,
           {sql.REVENUE} AS revenue_cents
    FROM members JOIN {sql.ORDERS} USING (customer_id) WHERE {sql.IS_REVENUE_STATUS} GROUP BY 1, 2, 3
"""
