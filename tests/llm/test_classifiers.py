"""Test the toxicity and quality classifiers on held-out labels. All text, including toxic examples, is synthetic."""

import io
import random
import tracemalloc
import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from claimlake.llm import factorization_machine, queries, sparse
from claimlake.llm.factorization_machine import FactorizationMachine
from claimlake.llm.pu_learning import estimate_prior, fit_non_negative, negative_risk
from claimlake.llm.quality import (
    FEATURE_NAMES,
    fit_quality,
    score_quality,
    extract_word_features,
)
from claimlake.llm.texts import Texts
from claimlake.llm.toxicity import fit_toxicity, score_toxicity
from claimlake.llm.training import sample_ids, training_labels
from tests.llm.corpus import (
    assert_other_columns_pass_through,
    make_docs_df,
    random_text,
)
from tests.support import collect_rows, read_table_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def recall_per_class(scored_rows: list[dict], labels: dict) -> tuple[float, float]:
    """Return the recall for class 0 and class 1 on the held-out documents."""
    held_out_pairs = [
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored_rows
        if held_out(row["doc_id"])
    ]
    return tuple(
        np.mean(
            [
                predicted == label
                for label, predicted in held_out_pairs
                if label == target_class
            ]
        )
        for target_class in (0, 1)
    )


def toxicity_scorer(docs, labels):
    model = fit_toxicity(docs, labels)
    return lambda df: score_toxicity(df, model)


def quality_scorer(docs, labels):
    model = fit_quality(docs, labels.filter("label = 1"))
    return lambda df: score_quality(df, model)


def test_training_labels_exclude_held_out_invalid_and_conflicting_rows(spark):
    rows = [(n, n % 2) for n in range(100)] * 2 + [
        (None, 1),
        (100, None),
        (101, 7),
        (102, 0),
        (102, 1),
    ]
    labels = training_labels(
        spark.createDataFrame(rows, "doc_id bigint, toxic int"), "toxic"
    )
    assert sorted(map(tuple, labels.collect())) == [
        row for row in rows[:100] if not held_out(row[0])
    ]
    assert (
        collect_rows(sample_ids(labels, 9))
        == collect_rows(sample_ids(labels.repartition(3), 20))[:9]
    )


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    features = rng.random((20, 5))
    labels = rng.integers(0, 2, 20)
    interactions = np.einsum(
        "ri,ij,rj->r", features, np.triu(model.factors @ model.factors.T, 1), features
    )
    assert model.margins(features) == pytest.approx(
        model.bias + features @ model.weights + interactions
    )

    def compute_loss() -> float:
        return np.mean(np.logaddexp(0, model.margins(features) * (1 - 2 * labels)))

    for params, gradient in zip(
        vars(model).values(), model.gradients(features, labels)
    ):
        loss_before = compute_loss()
        params.flat[-1] += 1e-7
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            gradient.flat[-1], abs=1e-5
        )


def test_pairwise_model_learns_term_interactions_that_linear_model_cannot(spark):
    rng, rows, labels = random.Random(11), [], {}
    for n in range(2500):
        is_hostile = rng.random() < 0.5
        targets_people = rng.random() < 0.5
        verb = rng.choice(
            ["banish", "despise"] if is_hostile else ["welcome", "cherish"]
        )
        noun = rng.choice(
            ["martians", "elves"] if targets_people else ["cruelty", "bigotry"]
        )
        rows.append(
            (n, f"{random_text(rng, 6, 200)} {verb} {random_text(rng, 4, 200)} {noun}")
        )
        labels[n] = int(is_hostile == targets_people)
    docs = make_docs_df(spark, rows)
    train_labels = training_labels(
        spark.createDataFrame(list(labels.items()), LABEL_SCHEMA), "label"
    )
    linear_rows, pairwise_rows = (
        collect_rows(score_toxicity(docs, fit_toxicity(docs, train_labels, rank=rank)))
        for rank in (0, 8)
    )
    assert np.mean(recall_per_class(linear_rows, labels)) < 0.65
    assert min(recall_per_class(pairwise_rows, labels)) > 0.97


def test_detects_toxic_terms_beyond_dedicated_feature_limit(spark):
    rng = random.Random(14)
    toxic_words, benign_words = (
        ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(300)]
        for _ in range(2)
    )
    train_rows = [
        (n, f"{random_text(rng, 5, 50)} {word}")
        for n, word in enumerate((toxic_words + benign_words * 2) * 4)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 900 < 300)) for n, _ in train_rows], LABEL_SCHEMA
    )
    test_rows = [
        (n, f"{random_text(rng, 5, 50)} {word}")
        for n, word in enumerate(toxic_words + benign_words)
    ]
    scored_rows = collect_rows(
        score_toxicity(
            make_docs_df(spark, test_rows),
            fit_toxicity(make_docs_df(spark, train_rows), labels),
        )
    )
    assert {row["doc_id"] for row in scored_rows if row["predicted"]} == set(range(300))


def test_training_on_long_texts_uses_bounded_memory(spark, monkeypatch):
    # Every training step uses the same amount of memory, so two are enough to measure the peak.
    monkeypatch.setattr(factorization_machine, "_STEPS", 2)
    text_expr = "concat_ws(' ', transform(sequence(1, 5000), n -> hex(xxhash64(id, n)))) AS text"
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "int(id % 2) AS label", text_expr
    )
    tracemalloc.start()
    try:
        model = fit_toxicity(docs, docs.select("doc_id", "label"))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 250e6
    assert model.machine.factors.any(axis=1).all()


def test_chunked_training_on_spilled_rows_matches_dense_training(monkeypatch):
    monkeypatch.setattr(sparse, "_PART_BYTES", 300)
    rng = np.random.default_rng(3)
    dense = rng.random((40, 6), np.float32) * (rng.random((40, 6)) < 0.5)
    labels = rng.integers(0, 2, 40)
    dense[:, 0] += 1
    rows, columns = dense.nonzero()
    packed = sparse.SparseRows(
        np.searchsorted(rows, np.arange(41)), 2 * columns, dense[rows, columns], 12
    ).packed()
    sizes = np.array([len(row) for row in packed])
    spilled = sparse.SpilledRows(
        io.BytesIO(b"".join(packed)),
        sizes.cumsum() - sizes,
        sizes,
        np.arange(12) // 2,
        6,
    )
    chunks = spilled.parts(np.arange(40))
    assert len(chunks) > 2 and np.concatenate(chunks).tolist() == list(range(40))
    dense_model, spilled_model = (
        FactorizationMachine.fit(features, labels, 2, 0, 2)
        for features in (dense, spilled)
    )
    assert spilled_model.margins(dense) == pytest.approx(
        dense_model.margins(dense), abs=1e-4
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_pu_learning_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(1)

    def sample_features(labels: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                rng.normal(size=(len(labels), 3)) + 2.5 * labels[:, None],
                np.ones(len(labels)),
            ]
        )

    latent_labels, test_labels = rng.random((2, 5000)) < prior
    positive = sample_features(np.ones(2000))
    unlabelled = sample_features(latent_labels)
    estimated_prior = estimate_prior(positive, unlabelled)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    assert (
        np.mean(
            (
                sample_features(test_labels)
                @ fit_non_negative(positive, unlabelled, estimated_prior)
                > 0
            )
            == test_labels
        )
        > 0.95
    )


def test_feature_scales_and_prior_use_full_corpus_instead_of_sample(spark):
    ids_df = spark.range(1000).toDF("doc_id")
    sampled_ids = [
        row["doc_id"] for row in collect_rows(sample_ids(ids_df, 100, seed=1))
    ]
    # High-quality documents make up 90% of the sample but only 40% of the corpus.
    positive_ids = {
        *sampled_ids[:90],
        *[n for n in range(1000) if n not in sampled_ids][:310],
    }
    rows = [
        (n, "these are plain words." if n in positive_ids else "buy!! " * 20)
        for n in range(1000)
    ]
    model = fit_quality(
        make_docs_df(spark, rows),
        ids_df.filter(ids_df.doc_id.isin(positive_ids)),
        max_rows=100,
    )
    features = extract_word_features(
        Texts.of(pa.array([text for _, text in rows])).words(b" ")
    )
    assert model.prior == pytest.approx(0.4)
    assert model.scale == pytest.approx(features.std(axis=0) + 0.05)


def test_risk_stays_non_negative_when_model_can_overfit():
    positive, unlabelled = np.random.default_rng(2).normal(size=(2, 30, 100))
    assert (
        negative_risk(
            fit_non_negative(positive, unlabelled, 0.5), positive, unlabelled, 0.5
        )[0]
        > -0.01
    )


def test_word_features_are_per_document_ratios():
    texts = ["go go go go", None, "GO!! | 42 END one.", "go go go go"]
    features = extract_word_features(Texts.of(pa.array(texts)).words(b" "))
    nonzero_features = [
        {name: ratio for name, ratio in zip(FEATURE_NAMES, row) if ratio}
        for row in features
    ]
    expected = {
        "short_words": 4 / 7,
        "words_said_twice": 3 / 7,
        "words_ending_a_repeated_triple": 1 / 7,
    }
    assert (
        nonzero_features[0] == nonzero_features[3] == expected
        and nonzero_features[1] == {}
    )
    assert [8 * nonzero_features[2].get(name, 0) for name in FEATURE_NAMES] == [
        3,
        0,
        1,
        1,
        1,
        2,
        2,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize("scorer", [toxicity_scorer, quality_scorer])
def test_edge_case_scores_depend_only_on_full_text(spark, scorer):
    rng, bad_text = random.Random(12), "dolt!! " * 30
    regular_rows = [
        (n, random_text(rng, 40) + f" {bad_text}" * (n % 4 == 0)) for n in range(300)
    ]
    bad_text_label = int(scorer is toxicity_scorer)
    labels = spark.createDataFrame(
        [(n, 1 - bad_text_label if n % 4 else bad_text_label) for n in range(1, 303)],
        LABEL_SCHEMA,
    )
    clean_prefix = random_text(rng, 50_000)
    edge_case_rows = [
        (301, None),
        (302, ""),
        (None, " \n"),
        (500, clean_prefix),
        (501, f"{clean_prefix} {bad_text * 9000}"),
    ]
    edge_case_rows += [regular_rows[0], (1, regular_rows[0][1])]
    score_docs = scorer(make_docs_df(spark, regular_rows + edge_case_rows), labels)
    scores = [
        row["score"]
        for row in collect_rows(score_docs(make_docs_df(spark, edge_case_rows)))
    ]
    assert len(scores) == len(edge_case_rows) and all(
        0 <= value <= 1 for value in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[5] == pytest.approx(scores[6])
    assert [round(value) for value in scores[3:6]] == [
        1 - bad_text_label,
        bad_text_label,
        bad_text_label,
    ]
    assert_other_columns_pass_through(
        score_docs, make_docs_df(spark, edge_case_rows[:3])
    )


@pytest.mark.parametrize("scorer, verdict", [(toxicity_scorer, 0), (quality_scorer, 1)])
def test_no_text_is_flagged_without_labels(spark, scorer, verdict):
    score_docs = scorer(
        make_docs_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_rows(score_docs(make_docs_df(spark, []))) == []
    assert [
        row["predicted"]
        for row in collect_rows(
            score_docs(make_docs_df(spark, [(1, "a b"), (2, None)]))
        )
    ] == [verdict, 0]


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_queries_meet_recall_thresholds_on_held_out_documents(
    spark, test_data, query, label
):
    data_dir = str(test_data / "sf0.1")
    scored_rows = collect_rows(query(spark, data_dir))
    assert sorted(row["doc_id"] for row in scored_rows) == sorted(
        row["doc_id"] for row in read_table_rows(data_dir, "documents")
    )
    assert all(row["held_out"] == held_out(row["doc_id"]) for row in scored_rows)
    negative_recall, positive_recall = recall_per_class(
        scored_rows,
        {row["doc_id"]: row[label] for row in read_table_rows(data_dir, "labels")},
    )
    clean_text_recall, bad_text_recall = (
        (negative_recall, positive_recall)
        if label == "toxic"
        else (positive_recall, negative_recall)
    )
    assert clean_text_recall > 0.99 and bad_text_recall > 0.9
