"""Tests for source mixing against the Poisson distribution and the target source proportions."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from claimlake.llm import queries
from claimlake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpus import assert_other_columns_pass_through
from tests.support import physical_plan, collect_rows, settings, read_table_rows

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def docs(spark):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'spam' END"
    )
    text_expr = "repeat('x', IF(id % 10 < 7, 10, 30))"
    return spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source_expr} AS source"
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1.0, 7.5, 900.0])
def test_poisson_quantile_inverts_cdf(rate):
    uniform_samples = np.random.default_rng(0).random(500)
    cdf = np.cumsum(
        [math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in range(2000)]
    )
    expected = [int((cdf < value).sum()) for value in uniform_samples]
    assert (
        poisson_quantile(pd.Series(uniform_samples), pd.Series([rate] * 500)).tolist()
        == expected
    )


def test_poisson_sampling_matches_target_proportions(docs):
    rows = collect_rows(
        mix_sources(docs, {"web": 1, "books": 3, "absent": 5}, epochs=2)
    )
    size_by_source = Counter()
    for row in rows:
        size_by_source[row["source"]] += len(row["text"])
    assert size_by_source == {
        "web": pytest.approx(160_000, rel=0.03),
        "books": pytest.approx(480_000, rel=0.03),
    }

    copy_counts = Counter(row["doc_id"] for row in rows)
    assert {(row["doc_id"], row["copy"], row["n_copies"]) for row in rows} == {
        (doc_id, copy_index, count)
        for doc_id, count in copy_counts.items()
        for copy_index in range(count)
    }
    assert np.var(
        [copy_counts[doc_id] for doc_id in range(20_000) if doc_id % 10 in (7, 8)]
    ) == pytest.approx(4, rel=0.1)


def test_row_order_is_randomized_and_depends_only_on_seed(spark, docs):
    rows = collect_rows(mix_sources(docs, {}, default_weight=1))
    assert [row["shuffle_key"] for row in rows] == sorted(
        row["shuffle_key"] for row in rows
    )
    assert (
        abs(np.corrcoef([row["doc_id"] for row in rows], range(len(rows)))[0, 1]) < 0.03
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_rows(mix_sources(docs.repartition(5), {}, default_weight=1)) == rows
        )
    assert collect_rows(mix_sources(docs, {}, default_weight=1, seed=1)) != rows


def test_sampling_handles_edge_cases(spark, either_size):
    rows = [
        (1, "x" * 1_000_000, "big"),
        (2, "y" * 1000, None),
        (None, None, None),
        (3, "", "blank"),
    ]
    docs_df = spark.createDataFrame([*rows, rows[1]], SCHEMA)
    rates = {
        row["source"]: row["rate"]
        for row in collect_rows(
            compute_sampling_rates(docs_df, {"big": 1}, default_weight=1)
        )
    }
    assert rates == {
        "big": pytest.approx(0.501),
        None: pytest.approx(250.5),
        "blank": 0,
    }
    copy_counts = Counter(
        (row["doc_id"], row["n_copies"])
        for row in collect_rows(mix_sources(docs_df, {"big": 1}, 1).drop("text"))
    )
    assert {doc_id for doc_id, _ in copy_counts} - {1} == {2, None}
    assert all(
        count == n_copies * (1 + (doc_id == 2))
        for (doc_id, n_copies), count in copy_counts.items()
    )
    assert all(180 < n_copies < 320 for doc_id, n_copies in copy_counts if doc_id != 1)


def test_handles_empty_input_and_missing_sources_and_rejects_negative_weights(
    spark, docs
):
    assert (
        collect_rows(mix_sources(spark.createDataFrame([], SCHEMA), {"web": 1})) == []
    )
    assert collect_rows(mix_sources(docs, {"absent": 1})) == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})


def test_other_columns_pass_through_and_plan_has_single_shuffle(docs):
    assert_other_columns_pass_through(
        lambda df: mix_sources(df, {"web": 1}), docs.where("doc_id < 30")
    )
    plan = physical_plan(mix_sources(docs, {"web": 1}))
    assert plan.count("+- Exchange") == 1 and plan.count("ArrowEvalPython") == 1


def test_query_preserves_all_document_fields(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(queries.source_mixture(spark, sample_dir))
    assert rows and all(
        docs_by_id[row["doc_id"]].items() <= row.items() for row in rows
    )
