"""Apply the customer change data capture (CDC) feed.

An upsert carries the full new row and a delete only the ID. Changes can be late, out of order or
duplicated, so precedence is determined by event time rather than arrival order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lead, lit, row_number

from nextbuy.columns import CUSTOMER_ID_COL
from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources.scratch import materialize

CHANGE_ID = "change_id"
CHANGED_AT = "changed_at"
CHANGE_TYPE = "change_type"
CHANGE_ORDER = (CHANGED_AT, CHANGE_ID)
VALIDITY_COLUMNS = ("_from_date", "_to_date")


def is_upsert() -> Column:
    """Return a condition matching upserts, the changes that carry a full customer row."""
    return col(CHANGE_TYPE) == "upsert"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key.

    Spark first selects one row per key in each partition, so hot keys shuffle little data.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    ranked_df = df.withColumn("_age", row_number().over(window))
    return ranked_df.filter(col("_age") == 1).drop("_age")


def get_latest_changes(
    changes_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change for each non-null customer ID, optionally within each group."""
    return get_latest_records(
        changes_df.filter(col(CUSTOMER_ID_COL).isNotNull()),
        [CUSTOMER_ID_COL, *group_cols],
        CHANGE_ORDER,
    )


def replace_customers(
    df: DataFrame, changed_df: DataFrame, replacements_df: DataFrame
) -> DataFrame:
    """Remove all rows whose customer ID is in ``changed_df``, then append ``replacements_df``."""
    unchanged_df = salted_lookup_join(
        df, changed_df.select(CUSTOMER_ID_COL), [CUSTOMER_ID_COL], "left_anti"
    )
    return unchanged_df.unionByName(replacements_df)


def build_customer_history(customers_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the customer table's end-of-day state.

    A row is valid from ``_from_date`` (inclusive) to ``_to_date`` (exclusive). Initial rows have a
    null ``_from_date`` and current rows have a null ``_to_date``.
    """
    dated_df = changes_df.withColumn("_from_date", col(CHANGED_AT).cast("date"))
    # Deduplicating to one change per customer per day keeps windows small, even for hot keys.
    next_change_date = lead("_from_date").over(
        Window.partitionBy(CUSTOMER_ID_COL).orderBy("_from_date")
    )
    daily_changes_df = materialize(
        get_latest_changes(dated_df, ["_from_date"]).withColumn(
            "_to_date", next_change_date
        )
    )
    first_changes_df = daily_changes_df.groupBy(CUSTOMER_ID_COL).agg(
        F.min("_from_date").alias("_to_date")
    )
    initial_df = salted_lookup_join(
        customers_df, first_changes_df, [CUSTOMER_ID_COL], "left"
    )
    return initial_df.unionByName(
        daily_changes_df.filter(is_upsert()), allowMissingColumns=True
    )


def snapshots_as_of(history_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the history rows valid on each given date, with that date as ``score_date``."""
    score_date, valid_from, valid_to = map(col, ("score_date", *VALIDITY_COLUMNS))
    return (
        history_df.withColumn(
            "score_date", explode(lit(list(dates)).cast("array<date>"))
        )
        .filter(
            (valid_from.isNull() | (valid_from <= score_date))
            & (valid_to.isNull() | (score_date < valid_to))
        )
        .withColumn("changed", valid_from.isNotNull())
        .drop(*VALIDITY_COLUMNS)
    )
