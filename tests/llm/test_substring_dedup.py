"""Tests for substring deduplication against a brute-force scan that tracks all previously seen byte windows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlake.llm import queries
from claimlake.llm.run_length_index import RunLengthIndex
from claimlake.llm.segments import Segments
from claimlake.llm.substring_dedup import remove_repeated_substrings
from claimlake.llm.suffix_array import build_suffix_array
from claimlake.llm.texts import Texts
from tests.llm.corpus import (
    assert_other_columns_pass_through,
    make_docs_df,
    sort_distinct_docs,
    random_text,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, read_table_rows

BYTE_TEXTS = st.lists(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def brute_force(rows, window: int) -> list[dict]:
    seen_windows, results = set(), {}
    for doc_id, text in sort_distinct_docs(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen_windows:
                removed_mask[start : start + window] = b"\1" * window
            seen_windows.add(data[start : start + window])
        results[doc_id, text] = {
            "n_bytes": len(data),
            "n_removed": removed_mask.count(1),
            "removed_spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", removed_mask)
            ],
            "kept": b"".join(
                data[run.start() : run.end()]
                for run in re.finditer(b"\0+", removed_mask)
            ),
        }
    return [
        {"doc_id": doc_id, "text": text} | results[doc_id, text]
        for doc_id, text in rows
    ]


def sorted_suffixes(texts) -> list[tuple[bytes, int]]:
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    return sorted((suffix, position) for position, suffix in enumerate(suffixes))


@settings(deadline=None, database=None)
@given(BYTE_TEXTS)
def test_suffix_array_compares_suffixes_up_to_text_boundary(texts):
    symbols = np.array(
        [symbol for text in texts for symbol in (*(byte + 1 for byte in text), 0)]
    )
    assert build_suffix_array(symbols).tolist() == [
        position for _, position in sorted_suffixes(texts)
    ]


@settings(deadline=None, database=None)
@given(BYTE_TEXTS)
def test_matching_statistics_from_run_samples_match_brute_force(texts):
    index = RunLengthIndex.build(Texts.of(pa.array(texts)))
    actual = [
        row
        for batch in index.matching_statistics()
        for row in zip(*(column.tolist() for column in batch))
    ]
    suffixes = sorted_suffixes(texts)
    adjacent_pairs = zip(suffixes, suffixes[-1:] + suffixes)
    assert actual == sorted(
        (pos, match_pos, len(os.path.commonprefix([a, b])))
        for (a, pos), (b, match_pos) in adjacent_pairs
    )


def test_index_size_is_nearly_constant_for_repeated_text():
    text = random_text(random.Random(0), 300)
    base_index, repeated_index = (
        RunLengthIndex.build(Texts.of(pa.array([text * n_copies])))
        for n_copies in (1, 50)
    )
    assert repeated_index.lengths.sum() == 50 * len(text) + 1
    assert len(repeated_index.heads) < len(base_index.heads) + 10


def test_segments_do_not_depend_on_neighbouring_texts():
    text = random_text(random.Random(1), 20_000)
    standalone, batched = (
        Segments.of(Texts.of(pa.array(texts)), 100)
        for texts in (["", text], ["x" * 777, text, "y" * 99])
    )
    assert standalone.windows.sum() == len(text) - 99
    for field in ("numbers", "starts", "windows", "leads", "anchors"):
        assert np.array_equal(
            getattr(standalone, field), getattr(batched, field)[batched.rows == 1]
        )


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    shared_infix = random_text(rng, 40)
    long_text = random_text(rng, 120_000)
    texts = [
        None,
        "",
        "short",
        passage,
        passage,
        "a" * 100,
        "a" * 101,
        "ab" * 300,
        "é" * 200,
        "\0" * 150,
    ]
    texts += [
        f"<{passage[:99]}>",
        f"<{passage[:100]}>",
        f"ñ{shared_infix}é",
        f"í{shared_infix}è",
    ]
    texts += [
        "z" * 600_000,
        long_text + long_text[1000:1300],
        long_text[-150:],
        long_text[2**18 - 80 : 2**18 + 80],
    ]
    texts += [
        f"{random_text(rng, 30)} {passage[rng.randrange(100) : rng.randrange(150, 350)]} {i}"
        for i in range(30)
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    duplicate_text = random_text(rng, 50)
    shared_suffix = random_text(rng, 50)
    rows += [
        (70, duplicate_text),
        (70, duplicate_text),
        (71, f"x {shared_suffix}"),
        (71, f"y {shared_suffix}"),
        (None, passage),
        (None, random_text(rng, 40)),
    ]
    assert_same_rows(
        remove_repeated_substrings(make_docs_df(spark, rows)), brute_force(rows, 100)
    )


@pytest.mark.parametrize("window", [2, 30])
def test_splitting_skewed_anchors_preserves_matches(spark, window):
    rng = random.Random(window)

    def generate_padding():
        return "".join(rng.choices("ab", k=rng.randrange(25)))

    rows = [
        (doc_id, f"{generate_padding()}a line that they all share{generate_padding()}")
        for doc_id in range(300)
    ]
    result_df = remove_repeated_substrings(
        make_docs_df(spark, rows), min_bytes=window, shard_bytes=8 * window
    )
    assert_same_rows(result_df, brute_force(rows, window))


def test_skewed_document_keys_are_salted(spark, as_if_huge):
    rng = random.Random(7)
    rows = [(doc_id, random_text(rng, 60)) for doc_id in range(30)]
    rows += [rows[3]] * 100 + [(None, rows[4][1])] * 100
    result_df = remove_repeated_substrings(make_docs_df(spark, rows))
    assert_same_rows(result_df, brute_force(rows, 100))
    assert re.search(r"hashpartitioning\(doc#.*_salt", physical_plan(result_df))


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert collect_rows(remove_repeated_substrings(make_docs_df(spark, []))) == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_substrings(make_docs_df(spark, []), min_bytes=0)


def test_other_columns_pass_through(spark):
    assert_other_columns_pass_through(
        remove_repeated_substrings, make_docs_df(spark, [(1, "ab" * 90), (2, None)])
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        {name: row[name] for name in ("doc_id", "n_bytes", "n_removed")}
        | {
            "n_spans": len(row["removed_spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force(rows, 100)
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)
