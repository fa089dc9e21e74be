"""Quality classifier: an additive model that uses only text statistics as features."""

import math
import string
from collections.abc import Callable

from pyspark.sql import DataFrame

from nextbuy.llm.additive import AdditiveModel, AdditiveParams, fit_additive
from nextbuy.llm.documents import wrap_documents
from nextbuy.llm.text_stats import TextStats
from nextbuy.llm.training import (
    MAX_TRAINING_ROWS,
    collect_feature_matrix,
    sample_labelled_documents,
    with_scores,
)
from nextbuy.sources.scratch import scratch_scope

THRESHOLD = 0.3

# Order matches the model's tables. Features are log1p-transformed to reduce the effect of outliers.
FEATURES: dict[str, Callable[[TextStats], float]] = {
    "words": lambda text: text.n_words,
    "word_length": lambda text: text.per_word(text.word_chars),
    "lines_per_word": lambda text: text.per_word(len(text.lines)),
    "symbols_per_word": lambda text: text.per_word(text.n_symbols),
    "stops_per_word": lambda text: text.per_word(text.count(".")),
    "commas_per_word": lambda text: text.per_word(text.count(",;:")),
    "exclamations_per_word": lambda text: text.per_word(text.count("!?")),
    "punctuation_share": lambda text: text.character_share(string.punctuation),
    "digit_share": lambda text: text.character_share(string.digits),
    "capital_share": lambda text: text.capital_share,
    "lettered_word_share": lambda text: text.lettered_word_share,
    "vocabulary_growth": lambda text: math.log(
        len(text.word_counts) + 1, text.n_words + 2
    ),
    "top_word_share": lambda text: text.top_word_share,
    "stutter_share": lambda text: text.stutter_share,
    "repeated_word_share": lambda text: text.per_word(text.n_repeat_words),
    "duplicate_line_share": lambda text: text.duplicate_line_share,
    "finished_line_share": lambda text: text.finished_line_share,
}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: AdditiveParams = AdditiveParams(),
) -> AdditiveModel:
    """Fit on at most ``max_rows`` documents, where ``label`` is 1 for high quality and 0 for low.

    With no usable labels, every text scores 0.5. With only one class, all scores are biased
    towards that class.
    """
    with scratch_scope():
        features, targets = collect_feature_matrix(
            sample_labelled_documents(docs, labels, max_rows), _extract_features
        )
    return fit_additive(features, targets, settings)


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and the ``predicted`` label.

    Rows are scored independently without a shuffle, so ids and duplicate rows have no effect. Null
    text is treated as empty. Empty input returns an empty DataFrame.
    """
    return with_scores(docs, _extract_features, model.probabilities, threshold)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    wrapped_docs = wrap_documents(docs).select("row", "row.text")
    return (
        score_quality(wrapped_docs, model, threshold)
        .filter("predicted = 1")
        .select("row.*")
    )


def _extract_features(text: bytes) -> list[float]:
    stats = TextStats(text)
    return [math.log1p(feature(stats)) for feature in FEATURES.values()]
