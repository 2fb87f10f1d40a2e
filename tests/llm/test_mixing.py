"""Test token budgets against hand-computed values and sampling against a full sort of each leaf."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from forecourt.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    allocate_leaf_budgets,
    sample_mixture,
)
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows

LEAF_SCHEMA = "path array<string>, supply bigint"
MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {("books", "en"): 4}),
    MixtureLevel("source"),
]


def collect_budgets(spark, available_tokens: dict, **config_kwargs) -> dict:
    leaves_df = table(
        spark,
        [(path.split(), n_tokens) for path, n_tokens in available_tokens.items()],
        LEAF_SCHEMA,
    )
    budget_rows = allocate_leaf_budgets(
        leaves_df, MixtureConfig(MIXTURE_LEVELS, **config_kwargs)
    ).collect()
    return {" ".join(path): budget for path, budget in budget_rows}


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    available_tokens = {
        "web en small": 50,
        "web en large": 9_000,
        "web de only": 9_000,
        "books en only": 60,
        "books de only": 9_000,
        "spam en only": 9_000,
    }
    # Web gets 750 tokens (375 for English). Books get 250 (200 for English before capping).
    assert collect_budgets(
        spark, available_tokens, total_tokens=1_000, max_epochs=2
    ) == {
        "web en small": 100,
        "web en large": 275,
        "web de only": 375,
        "books en only": 120,
        "books de only": 130,
    }


def test_redistributes_exhausted_domain_shortfall_and_preserves_total_budget(spark):
    available_tokens = {"web en a": 10, "web de a": 20} | {
        f"books de {name}": 500 for name in "abc"
    }
    budgets = collect_budgets(spark, available_tokens, total_tokens=1_000)
    assert sorted(budgets.values()) == [10, 20, 323, 323, 324]


def test_allocates_evenly_when_siblings_span_multiple_tasks(spark):
    leaves_df = table(spark, [([f"s{n}"], n) for n in range(1, 2_001)], LEAF_SCHEMA)
    total_tokens = sum(min(n, 700) for n in range(1, 2_001))
    budget_rows = allocate_leaf_budgets(
        leaves_df, MixtureConfig([MixtureLevel("source")], total_tokens), task_rows=500
    ).collect()
    assert {name: n for (name,), n in budget_rows} == {
        f"s{n}": min(n, 700) for n in range(1, 2_001)
    }


def test_samples_shortest_prefix_that_meets_each_leaf_budget(spark):
    records = [
        (n, "x " * (1 + n % 17), "en", "hot" if n % 10 else f"s{n % 3}")
        for n in range(900)
    ]
    documents_df = table(spark, records)
    sampled_df = sample_mixture(
        documents_df,
        MixtureConfig(
            [MixtureLevel("source")], total_tokens=2_400, max_epochs=3, seed=7
        ),
    )

    candidates_df = documents_df.withColumn("epoch", explode(lit([0, 1, 2])))
    sorted_rows = candidates_df.orderBy(
        "epoch", xxhash64(lit(7), "epoch", "doc_id")
    ).collect()
    tokens_by_source, expected = defaultdict(int), []
    for row in sorted_rows:
        if tokens_by_source[row.source] < 600:
            tokens_by_source[row.source] += len(row.text.split())
            expected.append((row.doc_id, row.epoch))
    assert rows(sampled_df["doc_id", "epoch"]) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_handles_edge_case_rows_and_budget_exceeding_available_tokens(spark):
    eligible_records = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", "en", "s"),
    ]
    eligible_records.append((2, prose(1, 200_000), "en", "s"))
    documents_df = with_conflicting_columns(
        table(spark, [*eligible_records, (3, None, "en", "s"), (4, " \n", "de", "s")])
    )
    sampled_df = sample_mixture(
        documents_df,
        MixtureConfig(
            [MixtureLevel("lang"), MixtureLevel("source")], corpus_share=9, max_epochs=2
        ),
    )
    assert rows(sampled_df["doc_id", "epoch"]) == [
        *[(None, 0), (None, 1)],
        *[(1, 0), (1, 0), (1, 1), (1, 1)],
        *[(2, 0), (2, 1)],
    ]
    assert preserves_conflicting_columns(
        sampled_df.collect()
    ) and sampled_df.columns == [*documents_df.columns, "epoch"]


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})
