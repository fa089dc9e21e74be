"""Jobs that evaluate historical scoring runs against observed purchases."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.columns import SCORED_AT_COL
from nextbuy.operators.outcomes import (
    score_decay_by_run,
    lift_by_run,
    monthly_spend_by_score,
    run_outcomes,
)
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.workspace import ConfigSource, Workspace


def observed_outcomes(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Join each historical score to the customer's purchases in the following 30 days.

    Writes ``observed_outcomes``, partitioned by run. Rerunning overwrites those partitions to
    include late-arriving purchases.
    """
    workspace = Workspace(spark, setup)
    outcomes_df = run_outcomes(
        workspace.read("score_history"), workspace.read("purchases")
    )
    table = PartitionedTable(
        workspace.table("observed_outcomes"), outcomes_df.schema, SCORED_AT_COL
    )
    table.overwrite(outcomes_df)
    return table.read()


def observed_lift_by_run(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Compute each historical run's decile lift from observed purchases."""
    workspace = Workspace(spark, setup)
    return lift_by_run(workspace.read("score_history"), workspace.read("purchases"))


def score_decay_backtest(
    spark: SparkSession, setup: ConfigSource, ages: tuple[int, ...] = (0, 30, 60)
) -> DataFrame:
    """Measure each historical run's AUC by score age to help choose a rescoring frequency."""
    workspace = Workspace(spark, setup)
    return score_decay_by_run(
        workspace.read("score_history"), workspace.read("purchases"), ages
    )


def spend_by_prior_score(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Aggregate monthly revenue by the buyer's score as of the purchase time."""
    workspace = Workspace(spark, setup)
    return monthly_spend_by_score(
        workspace.read_all_runs(), workspace.read("purchases")
    )
