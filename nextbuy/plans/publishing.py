"""Job that publishes features and predictions as catalog tables for downstream consumers."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nextbuy.operators.profiling import profile_columns
from nextbuy.plans.preparation import prepare_training_features
from nextbuy.plans.scoring import score_customers
from nextbuy.sources.tables import CatalogTable, compute_digest, to_sql_literal
from nextbuy.workspace import ConfigSource, Workspace

_PUBLISHED_TABLES = ("training_features", "scoring_features", "predictions")


def publish_catalog_tables(
    spark: SparkSession, setup: ConfigSource, database: str | None = None
) -> DataFrame:
    """Publish both feature tables and the predictions to the catalog and return column profiles.

    Tables without a configured catalog name are written to ``database``, whose default name is
    derived from the output directory. A missing database is created under that directory.
    If the predictions table does not exist, it is initialised from the published scores so that
    consumers have data to read until scoring completes.
    """
    workspace = Workspace(spark, setup)
    workspace.registry.pinned().require_ready()
    tables = dict(workspace.config.tables)
    if non_catalog_tables := [
        name
        for name in _PUBLISHED_TABLES
        if not isinstance(workspace.table(name), CatalogTable)
    ]:
        database = database or f"nextbuy_{compute_digest(workspace.output.uri)}"
        location = to_sql_literal((workspace.output / "catalog").absolute)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        tables |= {name: f"{database}.{name}" for name in non_catalog_tables}

    workspace = Workspace(spark, replace(workspace.config, tables=tables))
    if not workspace.table("predictions").exists() and workspace.has(
        "published_scores"
    ):
        workspace.table("predictions").replace(workspace.read("published_scores"))
    prepare_training_features(spark, workspace.config)
    score_customers(spark, workspace.config)

    profile_dfs = (
        profile_columns(spark.table(tables[name])).select(
            lit(name).alias("table_name"), "*"
        )
        for name in _PUBLISHED_TABLES
    )
    return reduce(lambda acc, df: acc.union(df), profile_dfs)
