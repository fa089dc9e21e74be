"""Rule-based quality filters, evaluated as a short-circuit cascade.

A text is dropped at the first rule that rejects it, so statistics needed only by later rules are
never computed. Each rule is profiled on a sample to measure its cost and which texts it rejects.
Rules are then ordered by rejections per second among the texts that passed all earlier rules. The
order affects the runtime and which rule is reported, but never which texts are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from nextbuy.llm.batches import map_batches
from nextbuy.llm.documents import unwrap_documents, text_or_empty
from nextbuy.llm.text_stats import TextStats

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns true if a text should be rejected."""

    name: str
    rejects: Callable[[TextStats], bool]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost and rejection rate, estimated on the sampled texts that reach it."""

    rule: Rule
    seconds_per_text: float
    rejected_share: float


BASE_RULES = (
    Rule("too_short", lambda stats: stats.n_words < 20),
    Rule(
        "repeated_passages",
        lambda stats: 100 * stats.n_repeat_words > 30 * stats.n_words,
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda stats: stats.per_word(stats.n_symbols) > 0.4),
    Rule("word_length", lambda stats: not 2 <= stats.per_word(stats.word_chars) <= 15),
    Rule("shouting", lambda stats: stats.capital_share > 0.6),
    Rule("few_letters", lambda stats: stats.lettered_word_share < 0.6),
    Rule("duplicate_lines", lambda stats: stats.duplicate_line_share > 0.3),
    Rule("stutter", lambda stats: stats.stutter_share > 0.3),
    Rule("one_word", lambda stats: stats.top_word_share > 0.4),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Order ``rules`` by profiling each in isolation on about ``sample_rows`` texts.

    Profiling runs on the executors. If the input is empty, the given order is preserved.
    """
    sample = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)
    profile_col = map_batches(
        partial(_profile_rules, rules),
        "struct<rejected: array<boolean>, seconds: array<double>>",
        text_or_empty(),
    )
    profiles = sample.select(profile_col.alias("trial")).select("trial.*").collect()
    shape = len(profiles), len(rules)
    rejected = np.array([profile.rejected for profile in profiles], bool).reshape(shape)
    return order_rules(
        rules, rejected, np.reshape([profile.seconds for profile in profiles], shape)
    )


def order_rules(
    rules: Sequence[Rule], rejected: np.ndarray, seconds: np.ndarray
) -> list[CascadeStep]:
    """Greedily order rules using per-text results and timings. Ties go to the cheaper rule."""
    steps = []
    remaining_rules = dict(enumerate(rules))
    while remaining_rules:
        num_texts = max(1, len(rejected))
        rejection_rates, costs = (
            rejected.sum(axis=0) / num_texts,
            seconds.sum(axis=0) / num_texts,
        )
        rejections_per_second = rejection_rates / np.maximum(costs, 1e-12)
        *_, best = min(
            (-rejections_per_second[i], costs[i], i) for i in remaining_rules
        )
        steps.append(
            CascadeStep(
                remaining_rules.pop(best),
                float(costs[best]),
                float(rejection_rates[best]),
            )
        )
        passed = ~rejected[:, best]
        rejected = rejected[passed]
        seconds = seconds[passed]
    return steps


def apply_cascade(
    docs: DataFrame,
    steps: Sequence[CascadeStep],
    stat_names: Sequence[str] = (),
    audit_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule to reject the row (null if none does).

    Two reporting options are evaluated on every text: ``stat_names`` lists ``TextStats`` counts to
    add as columns, and each rule in ``audit_rules`` adds its result as a column named after it.

    Rows are evaluated independently without a shuffle, so ids and duplicate rows have no effect.
    Null text is treated as empty, which the default rules reject. Empty input returns an empty
    DataFrame.
    """
    fields = dict.fromkeys(stat_names, "long") | {
        rule.name: "boolean" for rule in audit_rules
    }
    fields["rejected_by"] = "string"
    rules = [step.rule for step in steps]

    def evaluate_batch(texts: pa.Array) -> list[tuple]:
        return [
            (
                *(getattr(stats, name) for name in stat_names),
                *(rule.rejects(stats) for rule in audit_rules),
                next((rule.name for rule in rules if rule.rejects(stats)), None),
            )
            for stats in map(TextStats, texts.to_pylist())
        ]

    result_type = (
        f"struct<{', '.join(f'`{name}`: {dtype}' for name, dtype in fields.items())}>"
    )
    result_col = map_batches(evaluate_batch, result_type, text_or_empty())
    evaluated_docs = docs.select(struct("*").alias("row"), result_col.alias("verdict"))
    output_columns = {name: col("verdict")[name] for name in fields}
    return unwrap_documents(
        evaluated_docs,
        output_columns | {"kept": output_columns["rejected_by"].isNull()},
    )


def _profile_rules(rules: Sequence[Rule], texts: pa.Array) -> list[tuple]:
    profiles = []
    for text in texts.to_pylist():
        rejected, seconds = [], []
        for rule in rules:
            # Use a new TextStats so values cached by earlier rules do not distort the timing.
            stats = TextStats(text)
            start = time.thread_time()
            rejected.append(bool(rule.rejects(stats)))
            seconds.append(time.thread_time() - start)
        profiles.append((rejected, seconds))
    return profiles
