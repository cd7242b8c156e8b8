"""Test decontamination against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm import queries
from claimlake.llm.decontamination import _partition_benchmark, decontaminate
from claimlake.llm.fm_index import FMIndex, WaveletTree
from tests.llm.corpus import (
    assert_other_columns_pass_through,
    make_docs_df,
    random_text,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, read_table_rows

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items).toDF("item_id", "text")


def brute_force(rows, items, window: int = 10) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = WORD.findall((text or "").encode().lower())
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        text_bytes = (text or "").encode()
        matches = list(WORD.finditer(text_bytes.lower()))
        words, hit_mask, matched_ids = (
            tuple(match[0] for match in matches),
            bytearray(len(matches)),
            set(),
        )
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_mask[start : start + length] = b"\1" * length
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        spans = [
            (matches[run.start()].start(), matches[run.end() - 1].end())
            for run in re.finditer(b"\1+", hit_mask)
        ]
        for start, end in reversed(spans):
            text_bytes = text_bytes[:start] + text_bytes[end:]
        results.append(
            {
                "doc_id": doc_id,
                "text": text,
                "n_words": len(words),
                "n_hit": hit_mask.count(1),
            }
            | {"item_ids": sorted(map(str, matched_ids - {None}))}
            | {"removed_spans": [{"start": start, "end": end} for start, end in spans]}
            | {
                "clean_text": None if text is None else text_bytes.decode(),
                "contaminated": any(hit_mask),
            }
        )
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_rank_counts_preceding_occurrences(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols))
    ranks = [
        symbols[:position].count(symbol) for position, symbol in enumerate(symbols)
    ]
    assert [column.tolist() for column in tree.symbol_and_rank(positions)] == [
        symbols,
        ranks,
    ]
    assert tree.rank(np.array(symbols[::-1]), positions + 1).tolist() == [
        symbols[: position + 1].count(symbol)
        for position, symbol in enumerate(symbols[::-1])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=150),
    st.lists(st.integers(1, 4), min_size=4, max_size=4),
)
def test_fm_index_locates_every_occurrence(symbols, phrase):
    matches = FMIndex(np.array([*symbols, 0])).find(
        np.array(phrase), np.arange(4), np.full(4, 4)
    )
    positions = range(len(symbols))
    expected = [
        (offset, position)
        for offset in range(4)
        for position in positions
        if symbols[position : position + 4 - offset] == phrase[offset:]
    ]
    assert sorted(zip(*(column.tolist() for column in matches))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_words": 17, "part_bytes": 300}])
def test_edge_case_rows_match_brute_force(spark, sizes):
    rng = random.Random(3)
    words_a, words_b, null_id_words = (random_text(rng, 30).split() for _ in range(3))
    items = [
        (2, " ".join(words_a)),
        (10, " ".join(words_a[5:] + words_b)),
        (10, "Étude in C"),
        (7, None),
        (8, "?!"),
    ]
    items += [
        (9, "ha " * 12),
        items[0],
        (3, items[0][1]),
        (None, " ".join(null_id_words)),
    ]
    texts = [
        None,
        "",
        "...",
        " ".join(words_a[:9]),
        " ".join(words_a[:10]),
        "-\n".join(words_a).upper(),
        "ha " * 500,
    ]
    texts += [
        "an ÉTUDE in c, an étude in c",
        " ".join(words_b[:5]),
        " ".join(words_b[5:10]),
        " ".join(null_id_words),
    ]
    texts += [
        " ".join([*words_a[:10], *words_b[-10:], "x", *null_id_words[:12], *words_b]),
        f"{random_text(rng, 99)} {' '.join(words_b)} end",
    ]
    rows = [*enumerate(texts), (None, texts[4]), (4, texts[4])]
    assert_same_rows(
        decontaminate(
            make_docs_df(spark, rows), make_benchmark_df(spark, items), **sizes
        ),
        brute_force(rows, items),
    )


def test_matches_phrase_across_shard_boundary_in_long_text(spark):
    words = random_text(random.Random(4), 600_000).split()
    items = [(1, " ".join(words[2**19 - 5 : 2**19 + 5])), (2, " ".join(words[-11:]))]
    rows = [(1, " ".join(words))]
    assert_same_rows(
        decontaminate(make_docs_df(spark, rows), make_benchmark_df(spark, items)),
        brute_force(rows, items),
    )


def test_item_ids_for_skewed_text_are_split_across_partitions(spark):
    items = [(item_id, "a b") for item_id in range(1000, 1600)]
    rows = [(1, "x a b"), (2, "b a")]
    id_counts = [
        sum(map(len, partition["item_ids"].to_pylist()))
        for partition in _partition_benchmark(
            make_benchmark_df(spark, items), part_bytes=1600
        )
    ]
    assert sum(id_counts) == 600 and max(id_counts) < 300
    result_df = decontaminate(
        make_docs_df(spark, rows), make_benchmark_df(spark, items), part_bytes=1600
    )
    assert_same_rows(result_df, brute_force(rows, items))


def test_empty_tables(spark):
    assert (
        collect_rows(
            decontaminate(make_docs_df(spark, []), make_benchmark_df(spark, [(1, "a")]))
        )
        == []
    )
    rows = [(1, "a"), (2, None)]
    assert_same_rows(
        decontaminate(make_docs_df(spark, rows), make_benchmark_df(spark, [])),
        brute_force(rows, []),
    )


def test_other_columns_pass_through_without_shuffle(spark):
    docs = make_docs_df(spark, [(1, "a b c"), (2, None)])
    items = make_benchmark_df(spark, [(1, "b")]).selectExpr("*", "1 AS item_ids")
    assert_other_columns_pass_through(lambda df: decontaminate(df, items), docs)
    assert "Exchange" not in physical_plan(decontaminate(docs, items))


def test_contamination_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    expected = [
        {name: row[name] for name in ("doc_id", "n_words", "n_hit")}
        | {"n_items": len(row["item_ids"])}
        | {
            "items_sha256": hashlib.sha256(
                ",".join(row["item_ids"]).encode()
            ).hexdigest()
        }
        | {"contaminated": row["contaminated"]}
        for row in brute_force(rows, items)
    ]
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
