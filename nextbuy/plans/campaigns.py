"""Jobs that select campaign audiences from scores and measure campaign uplift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nextbuy.operators.campaigns import CAMPAIGN, audience_decisions, uplift_by_decile
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.sources.scratch import materialize
from nextbuy.workspace import ConfigSource, Workspace


def select_campaign_audience(
    spark: SparkSession,
    setup: ConfigSource,
    campaign: str = "next_offer",
    rest_days: int = 30,
    control_percent: int = 10,
) -> DataFrame:
    """Select opted-in predicted buyers not contacted recently, and hold out a control group.

    Writes the treatment group to ``campaign_send_lists``, and both treatment and control groups to
    ``campaign_groups``. Both tables are partitioned by campaign, and a rerun overwrites only its
    own partition. Returns the decision for every predicted buyer.
    """
    workspace = Workspace(spark, setup)
    inputs = map(
        workspace.read, ("published_scores", "scoring_customers", "campaign_contacts")
    )
    decisions = materialize(
        audience_decisions(*inputs, campaign, rest_days, control_percent)
    )
    campaign_decisions = decisions.withColumn(CAMPAIGN, lit(campaign))
    outputs = {
        "campaign_groups": campaign_decisions.filter(
            col("decision").isin("contact", "control")
        ),
        "campaign_send_lists": campaign_decisions.filter(
            col("decision") == "contact"
        ).drop("decision"),
    }
    for table_name, df in outputs.items():
        PartitionedTable(workspace.table(table_name), df.schema, CAMPAIGN).overwrite(
            df, [campaign]
        )
    return decisions


def campaign_uplift_by_decile(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Measure campaign uplift per score decile by comparing the treatment and control groups.

    High-propensity customers may buy anyway. Uplift below about two standard errors may be noise.
    """
    workspace = Workspace(spark, setup)
    contacts = workspace.read("campaign_contacts")
    purchases = workspace.read("purchases")
    return uplift_by_decile(contacts, workspace.read_all_runs(), purchases)
