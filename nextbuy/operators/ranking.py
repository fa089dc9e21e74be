"""Rank customers by descending score, breaking ties by customer ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

from nextbuy.columns import CUSTOMER_ID_COL, SCORE_COL
from nextbuy.functions.buckets import ntile_from_rank
from nextbuy.operators.ordering import GROUP_SIZE, RANK, with_rank
from nextbuy.operators.skew import salted_lookup_join

DECILES = 10
PERCENTILES = 100


def ranking_order() -> list[Column]:
    """Return the sort order used for customer targeting."""
    return [desc(SCORE_COL), asc(CUSTOMER_ID_COL)]


def best_scores(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the highest score per group and customer, excluding null customer IDs."""
    non_null_ids_df = scores_df.filter(col(CUSTOMER_ID_COL).isNotNull())
    return non_null_ids_df.groupBy(*group_cols, CUSTOMER_ID_COL).agg(
        F.max(SCORE_COL).alias(SCORE_COL)
    )


def with_best_score(customers_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Add each customer's highest score, keeping duplicate rows and dropping unscored customers."""
    return salted_lookup_join(customers_df, best_scores(scores_df), [CUSTOMER_ID_COL])


def with_tiles(
    scored_df: DataFrame, group_cols: Sequence[str] = (), **ntiles: int
) -> DataFrame:
    """Rank distinct customers within each group and add named ntile columns, e.g. ``decile=10``."""
    ntile_cols = {
        name: ntile_from_rank(col(RANK), col(GROUP_SIZE), n)
        for name, n in ntiles.items()
    }
    return with_rank(scored_df, group_cols, ranking_order()).withColumns(ntile_cols)


def top_customers(
    scored_df: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` distinct customers in each group, with their ``RANK``."""
    threshold = int(
        scored_df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        # Up to this threshold, Spark applies the window group limit before the shuffle.
        rank = row_number().over(
            Window.partitionBy(*group_cols).orderBy(*ranking_order())
        )
        ranked_df = scored_df.withColumn(RANK, rank)
    else:
        ranked_df = with_rank(scored_df, group_cols, ranking_order()).drop(GROUP_SIZE)
    return ranked_df.filter(col(RANK) <= limit)
