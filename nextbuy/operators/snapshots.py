"""Point-in-time customer snapshots: features from earlier purchases, labels from later ones."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lit,
    try_divide,
    when,
)

from nextbuy.columns import CUSTOMER_ID_COL, HORIZON_DAYS
from nextbuy.functions.names import column
from nextbuy.functions.numeric import zero_if_null
from nextbuy.functions.time import timestamp_ntz_literal
from nextbuy.operators.outcomes import (
    PURCHASED_AT,
    bought_within_horizon,
    deduplicate_purchases,
)
from nextbuy.operators.skew import salted_lookup_join

HISTORY_DAYS = 365
TREND_DAYS = 90


def purchase_features(purchases: DataFrame, as_of: date, target_col: str) -> DataFrame:
    """Build a training row for each customer with a known purchase at any time before ``as_of``.

    Column definitions match the customer tables: order count covers the last year, while total
    spend and average order value are lifetime figures. Features use only purchases received before
    ``as_of``, matching what a model would see in production. The target uses every purchase in the
    next 30 days, including late-arriving ones.
    """
    purchased_at = col(PURCHASED_AT)
    cutoff = _midnight(as_of)
    is_known = (purchased_at < cutoff) & (col("received_at") < cutoff)

    def in_lookback(days: int) -> Column:
        return is_known & (purchased_at >= _midnight(as_of, -days))

    def sum_spend(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("amount")))).cast("double")

    last_purchase = F.max(when(is_known, purchased_at.cast("date")))
    is_recent = in_lookback(TREND_DAYS)
    trend = try_divide(
        sum_spend(is_recent), sum_spend(in_lookback(2 * TREND_DAYS) & ~is_recent)
    )
    return (
        deduplicate_purchases(purchases, "received_at")
        .filter(
            (purchased_at < _midnight(as_of, HORIZON_DAYS))
            & col(CUSTOMER_ID_COL).isNotNull()
        )
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            lit(as_of).alias("as_of_date"),
            datediff(lit(as_of), last_purchase).alias("days_since_last_purchase"),
            count_if(in_lookback(HISTORY_DAYS)).alias("order_count_365d"),
            sum_spend(is_known).alias("total_spend"),
            try_divide(sum_spend(is_known), count_if(is_known)).alias(
                "avg_order_value"
            ),
            trend.alias("spend_trend"),
            bool_or(bought_within_horizon(cutoff)).cast("int").alias(target_col),
        )
        .filter(col("days_since_last_purchase").isNotNull())
    )


def infer_snapshot_date(customers: DataFrame) -> date | None:
    """Infer a customer table's snapshot date as the most common signup date plus tenure."""
    snapshot_date = date_add("signup_date", "tenure_days").alias("day")
    counts = customers.select(snapshot_date).dropna().groupBy("day").count()
    most_common = counts.orderBy(desc("count"), "day").first()
    return most_common and most_common.day


def target_agreement(
    customers: DataFrame, purchases: DataFrame, as_of: date | None, target_col: str
) -> DataFrame:
    """Count rows with a non-null ID by stored target and the target observed after ``as_of``."""
    cutoff = lit(as_of).cast("timestamp_ntz")
    buyers = (
        purchases.filter(bought_within_horizon(cutoff))
        .select(CUSTOMER_ID_COL)
        .distinct()
    )
    stored_targets = customers.filter(col(CUSTOMER_ID_COL).isNotNull()).select(
        CUSTOMER_ID_COL, column(target_col)
    )
    return (
        salted_lookup_join(
            stored_targets,
            buyers.withColumn("bought", lit(1)),
            [CUSTOMER_ID_COL],
            "left",
        )
        .groupBy(
            column(target_col).alias("stored_target"),
            zero_if_null("bought").alias("observed_target"),
        )
        .agg(count("*").alias("row_count"))
    )


def _midnight(day: date, offset_days: int = 0) -> Column:
    return timestamp_ntz_literal(
        datetime.combine(day, time.min) + timedelta(days=offset_days)
    )
