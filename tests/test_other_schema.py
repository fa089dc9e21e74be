"""Test the core jobs on a customer table with a different schema, derived from orders."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    datediff,
    format_string,
    least,
    lit,
    md5,
    when,
)

from nextbuy.config import Config
from nextbuy.operators.features import filter_labelled
from nextbuy.operators.metrics import classification_metrics
from nextbuy.plans.preparation import category_vocabulary
from nextbuy.plans.targeting import decile_lift_report
from nextbuy.workspace import Workspace


def create_customer_snapshot(spark, source_dir, as_of_date):
    """Return one row per customer as of a date, with a label sampled from a known propensity."""
    order_age_days = datediff(lit(as_of_date), col("o_orderdate").cast("date"))
    order_stats_df = (
        spark.read.parquet(f"{source_dir}/orders.parquet")
        .filter(order_age_days > 0)
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            F.min(order_age_days).alias("days"),
            count_if(order_age_days <= 365).alias("orders"),
        )
    )
    customers_df = spark.read.parquet(f"{source_dir}/customer.parquet").join(
        order_stats_df, "c_custkey", "left"
    )
    key = col("c_custkey")
    segment = col("c_mktsegment")
    feature_effects = (
        when(segment.isin("AUTOMOBILE", "BUILDING"), 20).otherwise(0)
        + when(col("days") <= 90, 15).otherwise(0)
        + when(col("c_acctbal") > 5000, 10).otherwise(0)
    )
    propensity = least(5 + 12 * col("orders") + feature_effects, lit(95))
    customer_id = format_string("C%09d", key)
    digest = md5(concat(lit(f"{as_of_date}:"), customer_id))
    label = (conv(digest[1:8], 16, 10).cast("long") % 100 < propensity).cast("int")
    return customers_df.fillna(0, "orders").select(
        customer_id.alias("Customer ID"),
        col("c_name").alias("Customer Name"),
        col("days").alias("Days Since Last Purchase"),
        col("orders").alias("Order Count (365D)"),
        when(key % 13 > 0, col("c_acctbal")).alias("Acct. Balance"),
        when(key % 11 > 0, segment).alias("Market Segment"),
        propensity.alias("Synthetic True Propensity"),
        label.alias("Purchased Next 30D"),
        (100.0 * label).alias("Next 30D Spend"),
    )


@pytest.fixture(scope="module")
def config(spark, medium_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("orders")
    scoring_df = create_customer_snapshot(spark, medium_tables, "2001-01-01")
    score = least(5 + 12 * col("Order Count (365D)"), lit(95)) / 100
    tables = {
        "training_customers": create_customer_snapshot(
            spark, medium_tables, "2000-01-01"
        ),
        "scoring_customers": scoring_df,
        "published_scores": scoring_df.select(
            "Customer ID", score, (score > 0.5).cast("int")
        ).toDF("customer_id", "propensity_score", "propensity_label"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return Config(data_dir=str(data_dir), target_column="Purchased Next 30D")


def test_lift_with_heavily_tied_scores(spark, config):
    report = decile_lift_report(spark, config).collect()
    assert [row.num_positive_actual for row in report] == [
        147,
        135,
        74,
        58,
        43,
        19,
        16,
        10,
        0,
        0,
    ]
    assert [row.num_positive_predicted for row in report] == [113] + [0] * 9
    assert report[0].lift == pytest.approx(2.9283, abs=1e-4)


def test_metrics_with_heavily_tied_scores(spark, config):
    workspace = Workspace(spark, config)
    scored_df = workspace.read("scoring_customers").join(
        workspace.read("published_scores"), "customer_id"
    )
    [metrics] = classification_metrics(filter_labelled(scored_df)).collect()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (100, 13, 509, 878)
    assert metrics.roc_auc == pytest.approx(0.723343, abs=1e-6)


def test_category_vocabulary(spark, config):
    categories = category_vocabulary(spark, config).orderBy("category_index").collect()
    expected = [
        "FURNITURE",
        "BUILDING",
        "MACHINERY",
        "AUTOMOBILE",
        "HOUSEHOLD",
        "UNKNOWN",
    ]
    assert [row.category for row in categories] == expected
