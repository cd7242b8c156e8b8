"""Tests for token counts against a reference Viterbi segmentation of each full text and against SentencePiece."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claimlake.llm import queries
from claimlake.llm.token_counts import (
    COST_STEP,
    PieceVocabulary,
    PrefixTrie,
    count_tokens,
    read_sentencepiece,
    token_totals,
)
from tests.llm.corpus import assert_other_columns_pass_through, make_docs_df
from tests.support import physical_plan, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def brute_force(encoded_texts: list[bytes], log_probabilities: dict) -> list[int]:
    costs = {
        piece.encode(): round(-log_prob / COST_STEP)
        for piece, log_prob in log_probabilities.items()
    }
    byte_fallback_cost = max(costs.values(), default=0) + 10 / COST_STEP
    max_piece_length = max(map(len, costs), default=1)
    counts = []
    for data in encoded_texts:
        best = [(0, 0)]
        for end in range(1, len(data) + 1):
            starts = [
                start
                for start in range(max(end - max_piece_length, 0), end)
                if data[start:end] in costs
            ]
            candidates = [
                (end - 1, byte_fallback_cost),
                *((start, costs[data[start:end]]) for start in starts),
            ]
            best.append(
                min(
                    (best[start][0] + cost, best[start][1] + 1)
                    for start, cost in candidates
                )
            )
        counts.append(best[-1][1])
    return counts


def spelled(text: str | None) -> bytes:
    return f" {text}".encode() if text else b""


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=12), unique=True, max_size=20),
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), max_size=15
    ),
)
def test_trie_has_one_node_per_prefix_and_counts_match_brute_force(
    words, log_probabilities
):
    words = [word.encode() for word in words]
    trie = PrefixTrie.of(pa.array(words, pa.binary()))
    assert len(trie.depths) == len(
        {b"", *(word[:end] for word in words for end in range(len(word) + 1))}
    )
    assert trie.terminal_counts(
        PieceVocabulary.of(log_probabilities)
    ).tolist() == brute_force(words, log_probabilities)


def test_edge_cases_match_brute_force(spark, model_file):
    pieces = read_sentencepiece(model_file)
    texts = [
        None,
        "",
        " ",
        "\n\n",
        "a    b  ",
        "naïve 日本語 😀\0",
        "the then there",
        "er" * 40_000,
        "word 12\n" * 9000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (6, texts[6])]
    actual = collect_rows(count_tokens(make_docs_df(spark, rows), pieces))
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    assert [row["n_tokens"] for row in actual] == brute_force(
        [spelled(text) for _, text in rows], pieces
    )
    assert [row["n_bytes"] for row in actual] == [
        len((text or "").encode()) for _, text in rows
    ]


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert collect_rows(count_tokens(make_docs_df(spark, []), {"a": -1.0})) == []
    totals_df = token_totals(
        count_tokens(make_docs_df(spark, [(1, None), (2, "")]), {})
    )
    assert collect_rows(totals_df) == [
        {"n_docs": 2, "n_bytes": 0, "n_tokens": 0, "bytes_per_token": None}
    ]


def test_other_columns_pass_through_and_plan_has_no_shuffle(spark):
    docs_df = make_docs_df(spark, [(1, "a a"), (2, None)])
    assert_other_columns_pass_through(
        lambda df: count_tokens(df, {" a": -1.0}), docs_df
    )
    assert "Exchange" not in physical_plan(count_tokens(docs_df, {" a": -1.0}))


def test_query_matches_brute_force_and_approximates_sentencepiece(
    spark, sample_dir, model_file
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    counts = {
        row["doc_id"]: row["n_tokens"]
        for row in collect_rows(queries.document_token_counts(spark, sample_dir))
    }
    assert counts == dict(
        zip(
            texts,
            brute_force(
                list(map(spelled, texts.values())), read_sentencepiece(model_file)
            ),
        )
    )
    reference_token_ids = SentencePieceProcessor(model_file=model_file).encode(
        list(texts.values())
    )
    assert sum(counts.values()) == pytest.approx(
        sum(map(len, reference_token_ids)), rel=0.05
    )
