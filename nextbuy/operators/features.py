"""Build a leakage-free feature table from raw customer data, inferring feature roles from types."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import StructField

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    FUTURE_SPEND_COL,
    LABEL_COL,
    TRUE_PROPENSITY_COL,
)
from nextbuy.functions.fill import fill_missing, is_missing, is_number, is_text
from nextbuy.functions.names import column, sanitize_column_names
from nextbuy.functions.reshape import explode_records

DEFAULT_TARGET = "purchased_next_30d"
# Excluded from model inputs: an identifier, a redundant feature, and two columns that leak
# the target.
DEFAULT_DROPPED_COLUMNS = (
    "customer_name",
    "last_purchase_date",
    TRUE_PROPENSITY_COL,
    FUTURE_SPEND_COL,
)


class ColumnRole(StrEnum):
    """The role of a column in feature preparation."""

    KEY = "key"
    TARGET = "target"
    DROPPED = "dropped"
    NUMERIC = "numeric"
    CATEGORICAL = "categorical"
    IGNORED = "ignored"

    @property
    def is_feature(self) -> bool:
        """Whether columns with this role are imputed and used as model inputs."""
        return self in (ColumnRole.NUMERIC, ColumnRole.CATEGORICAL)


@dataclass(frozen=True)
class FeatureRules:
    """The target column and the columns to drop, identified by sanitized name."""

    target: str = DEFAULT_TARGET
    dropped: tuple[str, ...] = DEFAULT_DROPPED_COLUMNS

    def role(self, field: StructField) -> ColumnRole:
        """Return the role of a field with a sanitized name. Internal ``_*`` columns are ignored."""
        if field.name == CUSTOMER_ID_COL:
            return ColumnRole.KEY
        if field.name == self.target:
            return ColumnRole.TARGET
        if field.name in self.dropped:
            return ColumnRole.DROPPED
        if field.name.startswith("_"):
            return ColumnRole.IGNORED
        if is_number(field):
            return ColumnRole.NUMERIC
        return ColumnRole.CATEGORICAL if is_text(field) else ColumnRole.IGNORED

    def number_features(self, df: DataFrame) -> list[str]:
        """Return the numeric feature names in schema order."""
        return [
            field.name for field in df.schema if self.role(field) is ColumnRole.NUMERIC
        ]

    def text_features(self, df: DataFrame) -> list[str]:
        """Return the categorical feature names in schema order."""
        return [
            field.name
            for field in df.schema
            if self.role(field) is ColumnRole.CATEGORICAL
        ]


def prepare_features(raw_df: DataFrame, rules: FeatureRules) -> DataFrame:
    """Sanitize names, drop leaking columns and impute features, preserving rows, order and types."""
    df = sanitize_column_names(raw_df)
    output_fields = [
        field for field in df.schema if rules.role(field) is not ColumnRole.DROPPED
    ]
    return df.select(
        *(
            (
                fill_missing(f).alias(f.name)
                if rules.role(f).is_feature
                else column(f.name)
            )
            for f in output_fields
        )
    )


def filter_labelled(df: DataFrame, target_col: str = DEFAULT_TARGET) -> DataFrame:
    """Keep rows whose target is 0 or 1, and add that value as ``LABEL_COL``."""
    label = column(target_col).try_cast("double")
    return df.filter(label.isin(0.0, 1.0)).withColumn(LABEL_COL, label.cast("int"))


def drop_incomplete_numeric_rows(df: DataFrame, rules: FeatureRules) -> DataFrame:
    """Drop rows missing any numeric feature, then select the key, target and numeric features."""
    numeric_cols = rules.number_features(df)
    for name in numeric_cols:
        df = df.filter(~is_missing(df.schema[name]))
    double_cols = (column(name).cast("double").alias(name) for name in numeric_cols)
    return df.select(CUSTOMER_ID_COL, column(rules.target), *double_cols)


def describe_columns(raw_df: DataFrame, rules: FeatureRules) -> DataFrame:
    """Return one row per raw column with its role and its missing and imputed value counts."""
    df = sanitize_column_names(raw_df)
    records = []
    for position, (raw_name, field) in enumerate(
        zip(raw_df.columns, df.schema), start=1
    ):
        role = rules.role(field)
        missing_count = count_if(is_missing(field))
        records.append(
            {
                "column_no": position,
                "raw_name": raw_name,
                "clean_name": field.name,
                "role": role.value,
                "row_count": count("*"),
                "missing_rows": missing_count,
                "filled_rows": (
                    missing_count if role.is_feature else lit(0).cast("bigint")
                ),
            }
        )
    return df.agg(explode_records(records))
