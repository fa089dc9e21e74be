"""Campaign targeting jobs that rank customers and measure the resulting lift and gains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextbuy.columns import CUSTOMER_ID_COL, SCORE_COL
from nextbuy.functions.scores import is_true_buyer
from nextbuy.operators.lift import approximate_lift, gains_curve, lift_report
from nextbuy.operators.ordering import RANK
from nextbuy.operators.ranking import DECILES, PERCENTILES, best_scores, with_tiles
from nextbuy.operators.segments import campaign_lists, segment_lift
from nextbuy.workspace import ConfigSource, Workspace


def decile_lift_report(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Report conversion rate and lift for each score decile, highest scores first.

    A customer converts if their true propensity is above 50. A lift of 3 in the top decile
    means that its conversion rate is three times the overall rate.
    """
    workspace = Workspace(spark, setup)
    customers_df = workspace.read("scoring_customers")
    scores_df = workspace.read("published_scores")
    return lift_report(customers_df, scores_df, is_true_buyer())


def approx_decile_lift(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Report decile lift using approximate score quantiles to avoid a global sort."""
    workspace = Workspace(spark, setup)
    customers_df = workspace.read("scoring_customers")
    scores_df = workspace.read("published_scores")
    return approximate_lift(customers_df, scores_df, is_true_buyer())


def lift_by_region(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Report decile lift within each region, for campaigns that are budgeted by region."""
    workspace = Workspace(spark, setup)
    customers_df = workspace.read("scoring_customers")
    scores_df = workspace.read("published_scores")
    return segment_lift(customers_df, scores_df, is_true_buyer(), "region")


def cumulative_gains(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Report the cumulative share of buyers and spend captured by the top score percentiles."""
    workspace = Workspace(spark, setup)
    return gains_curve(
        workspace.read_labelled("scoring_customers"), workspace.read("published_scores")
    )


def customer_score_deciles(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Assign each scored customer an exact rank, decile and percentile, where 1 scores highest."""
    scores_df = best_scores(Workspace(spark, setup).read("published_scores"))
    return with_tiles(scores_df, decile=DECILES, percentile=PERCENTILES).select(
        CUSTOMER_ID_COL,
        SCORE_COL,
        col(RANK).alias("score_rank"),
        "decile",
        "percentile",
    )


def top_customers_per_region(
    spark: SparkSession, setup: ConfigSource, length: int = 100
) -> DataFrame:
    """Export a campaign list of the ``length`` highest-scoring customers in each region.

    Overwrites ``campaign_lists``.
    """
    workspace = Workspace(spark, setup)
    customers_df = workspace.read("scoring_customers")
    scores_df = workspace.read("published_scores")
    return workspace.table("campaign_lists").replace(
        campaign_lists(customers_df, scores_df, "region", length)
    )
