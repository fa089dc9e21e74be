"""Jobs that transform raw customer tables into model features."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from nextbuy.columns import CUSTOMER_ID_COL, HORIZON_DAYS
from nextbuy.functions.names import column
from nextbuy.models.encoder import FeatureEncoder, FeatureSlot
from nextbuy.operators.features import (
    FeatureRules,
    drop_incomplete_numeric_rows,
    describe_columns,
    prepare_features,
)
from nextbuy.operators.holdout import Holdout, split_holdout
from nextbuy.operators.outcomes import latest_purchase_time
from nextbuy.operators.snapshots import purchase_features
from nextbuy.operators.split import is_training_row, assign_split
from nextbuy.operators.vocabulary import (
    encode,
    fit_vocabulary,
    text_slots,
    with_category_indices,
)
from nextbuy.sources.tables import Table, compute_fingerprint
from nextbuy.workspace import ConfigSource, Workspace


def write_feature_table(source: Table, output: Table, rules: FeatureRules) -> DataFrame:
    """Overwrite ``output`` with features prepared from ``source``, clustered by customer ID."""
    return output.replace(
        prepare_features(source.read(), rules), cluster_by=CUSTOMER_ID_COL
    )


def prepare_training_features(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Rebuild the feature table used for tuning and training.

    Drops PII and target leakage columns, imputes missing feature values and normalises column
    names. Writes ``training_features``.
    """
    workspace = Workspace(spark, setup)
    source = workspace.table("training_customers")
    output = workspace.table("training_features")
    return write_feature_table(source, output, workspace.rules)


def prepare_scoring_features(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Rebuild the scoring feature table using the same rules as training.

    Outcome columns are optional. Writes ``scoring_features``.
    """
    workspace = Workspace(spark, setup)
    source = workspace.table("scoring_customers")
    output = workspace.table("scoring_features")
    return write_feature_table(source, output, workspace.rules)


def load_or_build_training_features(workspace: Workspace) -> DataFrame:
    """Load the training feature table, rebuilding it if it is missing or stale.

    The table is stale if it differs from what the current raw table and rules produce. If there
    is no raw table, the stored features are returned unchanged.
    """
    table = workspace.table("training_features")
    if table.exists():
        if not workspace.has("training_customers"):
            return table.read()
        expected_df = prepare_features(
            workspace.table("training_customers").read(), workspace.rules
        )
        if compute_fingerprint(expected_df) == compute_fingerprint(table.read()):
            return table.read()
    return prepare_training_features(workspace.spark, workspace.config)


def training_holdout(
    workspace: Workspace, features: DataFrame | None = None
) -> Holdout:
    """Return the 80/20 train/validation split shared by all tuning and training jobs."""
    features = (
        load_or_build_training_features(workspace) if features is None else features
    )
    return split_holdout(
        features, workspace.rules, workspace.config.seed, workspace.config.trainer
    )


def column_roles(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Report each raw training column's role and number of imputed values.

    Review this whenever the source changes: decimal and boolean columns are retained but silently
    excluded from the model's features.
    """
    workspace = Workspace(spark, setup)
    return describe_columns(
        workspace.table("training_customers").read(), workspace.rules
    )


def train_validation_split(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Return the train/validation split assignment for each training row."""
    workspace = Workspace(spark, setup)
    customers_df = workspace.read("training_customers")
    return customers_df.select(
        CUSTOMER_ID_COL,
        column(workspace.rules.target),
        assign_split(workspace.config.seed),
    )


def category_vocabulary(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Fit category indices on the training split only.

    Writes ``category_vocabulary``.
    """
    workspace = Workspace(spark, setup)
    training_df = workspace.read("training_customers").filter(
        is_training_row(workspace.config.seed)
    )
    vocabulary_df = fit_vocabulary(
        training_df, workspace.rules.text_features(training_df)
    )
    return workspace.table("category_vocabulary").replace(vocabulary_df)


def training_feature_vectors(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Encode both splits using category indices fitted on the training split.

    Columns ``f0``, ``f1``, ... hold the categorical features followed by the numeric features,
    unscaled. Writes ``category_vocabulary``.
    """
    workspace = Workspace(spark, setup)
    customers_df = workspace.read("training_customers")
    categorical_cols = workspace.rules.text_features(customers_df)
    numeric_cols = workspace.rules.number_features(customers_df)
    categorical_slots = text_slots(
        category_vocabulary(spark, workspace.config), categorical_cols
    )
    encoder = FeatureEncoder((*categorical_slots, *map(FeatureSlot, numeric_cols)))
    return with_category_indices(customers_df, encoder).select(
        CUSTOMER_ID_COL,
        assign_split(workspace.config.seed),
        column(workspace.rules.target),
        *encoder.columns()
    )


def scoring_feature_vectors(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Encode the scoring rows as model inputs using the pinned version's encoder."""
    workspace = Workspace(spark, setup)
    encoder = workspace.registry.load_encoder(workspace.registry.pinned())
    return encode(workspace.read("scoring_customers"), encoder, CUSTOMER_ID_COL)


def skip_invalid_feature_rows(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Drop training rows with missing numeric features, for use cases that must not impute."""
    workspace = Workspace(spark, setup)
    return drop_incomplete_numeric_rows(
        workspace.read("training_customers"), workspace.rules
    )


def purchase_snapshot(
    spark: SparkSession, setup: ConfigSource, as_of: date | None = None
) -> DataFrame:
    """Build a training snapshot from purchases for a date that no customer table covers.

    ``as_of`` defaults to the latest date with a complete 30-day label window. Writes
    ``purchase_snapshot``, which can be used as ``training_customers``.
    """
    workspace = Workspace(spark, setup)
    purchases_df = workspace.read("purchases")
    if as_of is None:
        latest_purchase_at = latest_purchase_time(purchases_df)
        as_of = (
            latest_purchase_at.date() if latest_purchase_at else date.today()
        ) - timedelta(days=HORIZON_DAYS)
    snapshot_df = purchase_features(purchases_df, as_of, workspace.rules.target)
    return workspace.table("purchase_snapshot").replace(snapshot_df)
