"""A Spark ML logistic regression baseline for comparison with the boosted trees.

Each category has its own coefficient. Spark ML broadcasts all coefficients to every task, so the
number of categories it fits is capped. Coefficients for rarer categories are kept in a DataFrame
and fitted with Newton steps on top of the Spark ML model.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    least,
    lit,
    log1p,
    signum,
    stddev_pop,
    struct,
)

from nextbuy.columns import LABEL_COL, SCORE_COL
from nextbuy.functions.fill import fill_missing_numeric
from nextbuy.functions.names import column
from nextbuy.functions.numeric import clip, finite_or_null, zero_if_null
from nextbuy.functions.scores import sigmoid
from nextbuy.models.encoder import FeatureEncoder
from nextbuy.operators.features import FeatureRules
from nextbuy.operators.skew import detect_hot_keys, salted_lookup_join
from nextbuy.operators.vocabulary import (
    fit_vocabulary,
    text_slots,
    with_category_indices,
)
from nextbuy.sources.scratch import materialize

# Maximum number of categories per feature in the joint Spark ML fit, most frequent first.
JOINT_CATEGORIES = 2**20
_RARE_NEWTON_STEPS = 4
_MARGIN = "_margin"
# Standardised values, including infinities, are clipped to this many standard deviations.
_MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class _Preprocessor:
    """Indexes categorical features and standardises numeric features."""

    texts: FeatureEncoder
    numbers: dict[str, Column]

    @property
    def index_columns(self) -> list[str]:
        return [f"_index_{i}" for i in range(len(self.texts.slots))]

    def added_to(self, rows: DataFrame) -> DataFrame:
        index_exprs = dict(zip(self.index_columns, self.texts.columns()))
        return with_category_indices(rows, self.texts).withColumns(
            {**index_exprs, **self.numbers}
        )

    def for_joint_fit(self, preprocessed_df: DataFrame) -> DataFrame:
        """Add capped index columns for Spark ML, mapping all rare categories to the last index."""
        max_index = lit(float(JOINT_CATEGORIES))
        return preprocessed_df.withColumns(
            {f"{n}_joint": least(n, max_index) for n in self.index_columns}
        )


@dataclass(frozen=True)
class LinearModel:
    """A fitted baseline model. ``rare`` maps index columns to their rare-category coefficients."""

    inputs: _Preprocessor
    stages: PipelineModel
    rare: dict[str, DataFrame]

    def scores(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the score for each row."""
        margins_df = self.with_margins(self.inputs.added_to(rows))
        return margins_df.select(
            *map(column, keep), sigmoid(col(_MARGIN)).alias(SCORE_COL)
        )

    def with_margins(self, preprocessed_df: DataFrame) -> DataFrame:
        """Add the log-odds, plus a ``<name>_weight`` column with each ``rare`` table's contribution."""
        margins_df = self.stages.transform(self.inputs.for_joint_fit(preprocessed_df))
        margins_df = margins_df.withColumn(
            _MARGIN, vector_to_array(col("_log_odds"))[1]
        )
        for name, weights_df in self.rare.items():
            margins_df = salted_lookup_join(
                margins_df,
                weights_df,
                [name],
                "left",
                hot=detect_hot_keys(preprocessed_df, [name]),
            )
            margins_df = margins_df.withColumn(
                _MARGIN, col(_MARGIN) + zero_if_null(f"{name}_weight")
            )
        return margins_df


def fit_linear(
    rows: DataFrame, rules: FeatureRules, l2_penalty: float = 10.0
) -> LinearModel:
    """Fit on labelled rows, using one-hot categories and log-scaled, standardised numeric features.

    The L2 penalty is added to the summed loss, so its effect weakens as the dataset grows.
    """
    categorical_cols = rules.text_features(rows)
    encoder = FeatureEncoder(
        text_slots(
            materialize(fit_vocabulary(rows, categorical_cols)), categorical_cols
        )
    )
    preprocessor = _Preprocessor(
        encoder, _standardise_features(rows, rules.number_features(rows))
    )
    table = materialize(
        preprocessor.added_to(rows).select(
            *preprocessor.index_columns, *preprocessor.numbers, LABEL_COL
        )
    )
    row_count = table.count()
    if not row_count:
        raise ValueError("there are no labelled rows to train on")

    joint_cols = [f"{name}_joint" for name in preprocessor.index_columns]
    one_hot_cols = [f"{name}_indicators" for name in preprocessor.index_columns]
    one_hot = OneHotEncoder(
        inputCols=joint_cols, outputCols=one_hot_cols, handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, *preprocessor.numbers], outputCol="_vector"
    )
    regression = LogisticRegression(
        featuresCol="_vector",
        labelCol=LABEL_COL,
        probabilityCol="",
        predictionCol="",
        rawPredictionCol="_log_odds",
        family="binomial",
        regParam=l2_penalty / row_count,
        standardization=False,
        tol=1e-4,
    )
    stages = (
        [one_hot, assembler, regression]
        if categorical_cols
        else [assembler, regression]
    )
    model = LinearModel(
        preprocessor, Pipeline(stages=stages).fit(preprocessor.for_joint_fit(table)), {}
    )
    slots = zip(preprocessor.index_columns, encoder.slots)
    high_cardinality_cols = [
        name for name, slot in slots if len(slot.categories) > JOINT_CATEGORIES
    ]
    for name in high_cardinality_cols * _RARE_NEWTON_STEPS:
        weights_df = materialize(_update_rare_weights(model, table, name, l2_penalty))
        model = replace(model, rare={**model.rare, name: weights_df})
    return model


def _update_rare_weights(
    model: LinearModel, table: DataFrame, name: str, l2_penalty: float
) -> DataFrame:
    """Take one Newton step per rare category of a feature, independently as they share no rows."""
    weight = zero_if_null(F.max(f"{name}_weight")) if name in model.rare else lit(0.0)
    probability = sigmoid(col(_MARGIN))
    gradient = F.sum(col(LABEL_COL) - probability) - l2_penalty * weight
    newton_step = gradient / (F.sum(probability * (1 - probability)) + l2_penalty)
    rare_df = model.with_margins(table.filter(col(name) >= JOINT_CATEGORIES))
    return rare_df.groupBy(name).agg((weight + newton_step).alias(f"{name}_weight"))


def _standardise_features(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, Column]:
    # A signed log transform stops a few very large accounts from dominating the scale.
    log_cols = [
        signum(fill_missing_numeric(f)) * log1p(F.abs(fill_missing_numeric(f)))
        for f in features
    ]
    if not log_cols:
        return {}
    moments = rows.agg(
        *(
            struct(avg(finite_col), stddev_pop(finite_col))
            for finite_col in map(finite_or_null, log_cols)
        )
    ).first()
    return {
        f"_number_{i}": clip(
            (log_col - (mean or 0.0)) / (stddev or 1.0), -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        for i, (log_col, (mean, stddev)) in enumerate(zip(log_cols, moments))
    }
