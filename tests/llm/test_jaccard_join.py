"""Tests for the Jaccard similarity join against a brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm import jaccard_join, queries
from claimlake.llm.arrays import lengths_to_offsets, concat_ranges
from claimlake.llm.jaccard_join import near_duplicate_groups
from claimlake.llm.skipping_join import SkippingJoin
from tests.brute_force import components
from tests.llm.corpus import (
    assert_other_columns_pass_through,
    make_docs_df,
    sort_distinct_docs,
    random_text,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def shingles(text: str | None, shingle_size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def similar_pairs(sets, threshold_pct: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]


def brute_force(
    rows, shingle_size: int = 5, threshold_pct: int = 80, count_links: bool = False
) -> list[dict]:
    docs = sort_distinct_docs(rows)
    shingle_sets = [shingles(text, shingle_size) for _, text in docs]
    pairs = similar_pairs(shingle_sets, threshold_pct)
    link_counts = np.bincount(
        np.array(pairs, int).ravel(), minlength=len(docs)
    ).tolist()
    results = {
        docs[i]: {
            "n_shingles": len(shingle_sets[i]),
            "component_id": docs[min(component)][0],
            "is_representative": i == min(component),
        }
        | ({"n_links": link_counts[i]} if count_links else {})
        for component in components(range(len(docs)), pairs)
        for i in component
    }
    return [{"doc_id": row[0], "text": row[1]} | results[row] for row in rows]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_text(
            rng, rng.randrange(3)
        ).split()
    return " ".join(words)


def make_skipping_join(
    sets, threshold_pct: int, token_filter=lambda tokens: tokens >= 0
) -> SkippingJoin:
    tokens = np.array([token for token_set in sets for token in sorted(token_set)])
    sizes = np.array(list(map(len, sets)))
    prefix_positions = concat_ranges(
        lengths_to_offsets(sizes)[:-1], sizes * (100 - threshold_pct) // 100 + 1
    )
    return SkippingJoin(
        tokens,
        lengths_to_offsets(sizes),
        prefix_positions[token_filter(tokens[prefix_positions])],
        threshold_pct,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([30, 60, 80, 100]),
)
def test_token_partitioned_tiles_emit_each_pair_once(sets, threshold_pct):
    all_sets_mask = np.ones(len(sets), bool)
    actual_pairs = []
    for partition in range(3):
        join = make_skipping_join(
            sets, threshold_pct, lambda tokens: tokens % 3 == partition
        )
        for probe, matches in join.links(all_sets_mask, all_sets_mask):
            actual_pairs += [
                tuple(sorted((probe, match)))
                for match in join.answered_here(probe, matches)
            ]
    assert sorted(actual_pairs) == similar_pairs(sets, threshold_pct)


def test_length_and_position_filters_prune_candidates():
    probe = set(range(100, 120))
    oversized = {100, *range(200, 260)}
    late_overlap = {1, 2, 3, 100, *range(300, 316)}
    candidate = {100, *range(400, 419)}
    assert make_skipping_join(
        [probe, oversized, late_overlap, candidate], 80
    ).candidates(0).tolist() == [0, 3]


def test_similar_sets_reuse_results_without_probing_index(monkeypatch):
    join = make_skipping_join([set(range(100)) - {i} for i in range(40)], 80)
    probed = []
    monkeypatch.setattr(
        join,
        "candidates",
        lambda probe, original=join.candidates: probed.append(probe) or original(probe),
    )
    assert (
        sum(
            len(matches)
            for _, matches in join.links(np.ones(40, bool), np.ones(40, bool))
        )
        == 40 * 39 // 2
    )
    assert probed == [0]


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(7)
    words = random_text(rng, 104).split()
    long_text = random_text(rng, 200_000)
    texts = [
        None,
        None,
        "",
        "",
        " \n\t",
        "one",
        "ONE ",
        "a b c d",
        "a\tb\nc  D",
        "a b c d e",
    ]
    texts += ["É", "é", "a\u00a0b", "a b"]
    texts += [" ".join(words[:length]) for length in (104, 84, 67)] + [
        "ha " * 50,
        "ha " * 5,
        long_text,
        f"{long_text} more",
    ]
    texts += [
        " ".join(long_text.split()[start : start + 104]) for start in range(0, 60, 10)
    ]
    rows = list(zip(rng.sample(range(-40, 40), len(texts)), texts))
    rows += [
        (50, "twice"),
        (50, "twice"),
        (51, "same id"),
        (51, "Same id"),
        (None, "one"),
        (None, "no id"),
    ]
    assert_same_rows(
        near_duplicate_groups(make_docs_df(spark, rows), count_links=True),
        brute_force(rows, count_links=True),
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_splitting_large_groups_into_blocks_preserves_links(
    spark, as_if_huge, count_links
):
    rng = random.Random(8)
    boilerplate = random_text(rng, 60)
    base_texts = [f"{boilerplate} {random_text(rng, length)}" for length in (3, 12, 90)]
    rows = [
        (i, apply_random_edits(rng, base_texts[i % 3], rng.randrange(5)))
        for i in range(240)
    ]
    result_df = near_duplicate_groups(
        make_docs_df(spark, rows), 3, 85, count_links=count_links, block_sets=12
    )
    assert_same_rows(result_df, brute_force(rows, 3, 85, count_links))


@pytest.mark.parametrize(
    "own_words", [1, 50], ids=["all linked", "linked to the original only"]
)
def test_join_scales_linearly_with_near_duplicate_group_size(
    spark, monkeypatch, own_words
):
    rng, tile_row_counts = random.Random(9), []
    base_text = random_text(rng, 300)
    rows = [
        (0, base_text),
        *(
            (
                i,
                f"{apply_random_edits(rng, base_text, 1)} {random_text(rng, own_words)}",
            )
            for i in range(1, 3000)
        ),
    ]
    original_join_tiles = jaccard_join._join_tiles

    def join_tiles_spy(tiles_df, join):
        tile_row_counts.append(tiles_df.count())
        return original_join_tiles(tiles_df, join)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    assert {
        row["component_id"]
        for row in collect_rows(
            near_duplicate_groups(make_docs_df(spark, rows), block_sets=100)
        )
    } == {0}
    block_cross_join_row_count = len(rows) * len(rows) / 100
    assert sum(tile_row_counts) < block_cross_join_row_count / 5


def test_handles_empty_input_and_rejects_invalid_percent(spark):
    assert collect_rows(near_duplicate_groups(make_docs_df(spark, []))) == []
    with pytest.raises(ValueError, match="percent"):
        near_duplicate_groups(make_docs_df(spark, []), percent=0)


def test_other_columns_pass_through(spark):
    assert_other_columns_pass_through(
        near_duplicate_groups, make_docs_df(spark, [(1, "a b"), (2, "A B"), (3, None)])
    )


def test_query_matches_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")]
    )
    expected_without_text = [
        {name: value for name, value in row.items() if name != "text"}
        for row in expected
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected_without_text)
