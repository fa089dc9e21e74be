"""Tests for the quality rule cascade: text statistics, rule ordering and filter results."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from nextbuy.llm.quality_rules import (
    RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from nextbuy.llm.text_stats import TextStats
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@given(
    st.lists(
        st.sampled_from(["a ", "a a a a ", "é#", "\n", "\r", "\x1c", "\xa0", "😀"])
    )
)
def test_counts_match_brute_force(parts):
    stats = TextStats("".join(parts).encode())
    assert tuple(
        getattr(stats, name) for name in COUNT_COLUMNS
    ) == brute_force.compute_quality_counts("".join(parts))


def test_each_rule_rejects_violations_and_accepts_clean_text():
    violations_by_rule = {
        "too_short": generate_text(19, 0),
        "repeated_passages": " ".join(words(20, 0) * 2),
        "symbols": " | ".join(words(50, 0)),
        "word_length": " ".join(word * 9 for word in words(50, 0)),
        "shouting": generate_text(50, 0).upper(),
        "few_letters": " ".join(map(str, range(100, 150))),
        "duplicate_lines": "\n".join(["see more"] * 20),
        "stutter": " ".join(f"{word} {word}" for word in words(50, 0)),
        "one_word": " buy ".join(words(50, 0)),
    }
    for rule in RULES:
        assert rule.rejects(
            TextStats(violations_by_rule[rule.name].encode())
        ), rule.name
        assert not any(
            rule.rejects(TextStats(generate_text(n, n).encode()))
            for n in range(20, 400, 7)
        )


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, bool) for name in ("dear", "shadowed", "cheap", "idle")]
    rejected = np.array([[1, 1, 1, 0], [1, 1, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool)
    steps = order_rules(rules, rejected, np.tile([10.0, 2.0, 1.0, 0.5], (4, 1)))
    assert [step.rule.name for step in steps] == ["cheap", "dear", "idle", "shadowed"]
    assert (steps[1].seconds_per_text, steps[1].rejected_share) == (10.0, 0.5)


def test_plan_orders_fast_rule_before_equivalent_slow_rule(spark):
    rules = [
        Rule("slow", lambda stats: sum(range(200_000)) > 0 and stats.n_words < 20),
        Rule("fast", lambda stats: stats.n_words < 20),
    ]
    docs_df = create_documents_df(spark, [(n, generate_text(n, n)) for n in range(40)])
    assert [step.rule.name for step in plan_cascade(docs_df, rules)] == ["fast", "slow"]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda s: s.n_words == 0),
        Rule("one", lambda s: 1 / s.n_words == 1),
    ]
    docs_df = create_documents_df(spark, [(0, None), (1, "a"), (2, "a b")])
    result_df = apply_cascade(docs_df, [CascadeStep(rule, 0, 0) for rule in rules])
    assert to_multiset(result_df, "doc_id", "rejected_by", "kept") == to_multiset(
        [(0, "empty", False), (1, "one", False), (2, None, True)]
    )


def test_edge_case_rows(odd_docs):
    result_df = apply_cascade(odd_docs, plan_cascade(odd_docs), COUNT_COLUMNS)
    counts = [
        (doc_id, *brute_force.compute_quality_counts(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [(*row, row[1] >= 20, "mine") for row in counts]
    assert to_multiset(
        result_df, "doc_id", *COUNT_COLUMNS, "kept", "verdict"
    ) == to_multiset(expected)


def test_empty_table(no_docs):
    steps = plan_cascade(no_docs)
    assert tuple(step.rule for step in steps) == RULES
    assert apply_cascade(no_docs, steps).collect() == []
