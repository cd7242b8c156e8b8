"""Tests for line deduplication against a brute-force loop over documents and lines."""

import random
import re

import pytest

from claimlake.llm import queries
from claimlake.llm.line_dedup import remove_repeated_line_chunks
from tests.llm.corpus import (
    assert_other_columns_pass_through,
    make_docs_df,
    sort_distinct_docs,
    random_text,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, read_table_rows


def brute_force(rows, window: int = 2) -> list[dict]:
    first_seen, results, offset = {}, {}, 0
    for doc_id, text in sort_distinct_docs(rows):
        lines, duplicate_chunks = text.split("\n") if text else [], []
        for i in range(len(lines) - window + 1):
            if (
                first_seen.setdefault(tuple(lines[i : i + window]), offset + i) + window
                <= offset + i
            ):
                if not duplicate_chunks or i not in duplicate_chunks[-1]:
                    duplicate_chunks.append(set())
                duplicate_chunks[-1].update(range(i, i + window))
        offset += len(lines)
        removed_chunks = [
            chunk
            for chunk in duplicate_chunks
            if any(lines[i].encode().strip() for i in chunk)
        ]
        removed_indices = set().union(*removed_chunks)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results[doc_id, text] = {
            "doc_id": doc_id,
            "text": text and "\n".join(retained_lines),
            "n_lines": len(lines),
        } | {
            "n_removed_lines": len(lines) - len(retained_lines),
            "n_removed_chunks": len(removed_chunks),
        }
    return [results[row] for row in rows]


def random_lines(rng: random.Random, count: int) -> list[str]:
    return [random_text(rng, 4) for _ in range(count)]


def cleaned_lines(spark, texts: list[list[str]]) -> list[list[str]]:
    result_df = remove_repeated_line_chunks(
        make_docs_df(spark, list(enumerate(map("\n".join, texts))))
    )
    return [
        row["text"].split("\n")
        for row in sorted(collect_rows(result_df), key=lambda row: row["doc_id"])
    ]


@pytest.mark.parametrize("window", [2, 3])
def test_edge_cases_match_brute_force(spark, window):
    rng = random.Random(5)
    block = random_lines(rng, 40)
    shared_text = "\n".join(random_lines(rng, 9))
    long_doc_lines = random_lines(rng, 30_000)
    texts = [
        None,
        "",
        "one line",
        "one line",
        "\n\n \n",
        "\n\n \n",
        "é\r\nü\r\n",
        "é\r\nü\r\n",
        "é\nü\n",
        "x\n" * 50,
    ]
    texts += [
        "\n".join(random_lines(rng, offset) + block + random_lines(rng, 3))
        for offset in range(6)
    ]
    texts += ["\n".join(block * 3), "\n".join(long_doc_lines + long_doc_lines[-90:-40])]
    rows = [
        *enumerate(texts),
        (50, shared_text),
        (50, shared_text),
        (51, f"a\n{shared_text}"),
        (51, f"b\n{shared_text}"),
        (None, shared_text),
    ]
    result_df = remove_repeated_line_chunks(make_docs_df(spark, rows), window)
    assert_same_rows(result_df, brute_force(rows, window))


def test_removes_duplicate_block_at_any_offset_and_preserves_unique_lines(spark):
    rng = random.Random(6)
    block = random_lines(rng, 60)
    unique_lines = [random_lines(rng, offset + 2) for offset in range(12)]
    rows = [
        (i, "\n".join(lines[:i] + block + lines[i:]))
        for i, lines in enumerate(unique_lines)
    ]
    for row in collect_rows(remove_repeated_line_chunks(make_docs_df(spark, rows))):
        assert set(unique_lines[row["doc_id"]]) <= set(row["text"].split("\n"))
        assert (
            row["n_removed_lines"] == 60 if row["doc_id"] else row["text"] == rows[0][1]
        )


def test_fully_removes_short_duplicate_blocks_at_start_middle_and_end(spark):
    rng, texts, expected = random.Random(8), [], []
    for size in range(2, 9):
        for position in range(5):
            block = random_lines(rng, size)
            unique_lines = random_lines(rng, 4)
            first_doc = random_lines(rng, 2) + block + random_lines(rng, 2)
            texts += [
                first_doc,
                unique_lines[:position] + block + unique_lines[position:],
            ]
            expected += [first_doc, unique_lines]
    assert cleaned_lines(spark, texts) == expected


def test_removes_blank_lines_only_within_blocks_and_preserves_single_duplicate_lines(
    spark,
):
    block_with_blanks = ["a", "", "", "", "b"]
    unchanged_docs = [["c", "", "", "", "d"], ["e", "a", "f"]]
    assert cleaned_lines(
        spark, [block_with_blanks, ["g", *block_with_blanks, "h"], *unchanged_docs]
    ) == [block_with_blanks, ["g", "h"], *unchanged_docs]


def test_runs_of_identical_lines_keep_only_first_two_occurrences_in_corpus(spark):
    texts, expected = [], []
    for length in (4, 5, 8, 9, 181):
        line, a, b, c, d = (f"{name} {length}" for name in "xabcd")
        texts += [[a, *[line] * length, b], [c, *[line] * (length + 3), d]]
        expected += [[a, line, line, b], [c, d]]
    assert cleaned_lines(spark, texts) == expected


def test_skewed_document_keys_are_salted(spark, as_if_huge):
    rng = random.Random(7)
    rows = [(doc_id, "\n".join(random_lines(rng, 6))) for doc_id in range(30)]
    rows += [rows[3]] * 100 + [(None, rows[4][1])] * 100
    result_df = remove_repeated_line_chunks(make_docs_df(spark, rows))
    assert_same_rows(result_df, brute_force(rows))
    assert re.search(r"hashpartitioning\(doc#.*_salt", physical_plan(result_df))


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert collect_rows(remove_repeated_line_chunks(make_docs_df(spark, []))) == []
    with pytest.raises(ValueError, match="window"):
        remove_repeated_line_chunks(make_docs_df(spark, []), window=1)


def test_other_columns_pass_through(spark):
    assert_other_columns_pass_through(
        remove_repeated_line_chunks,
        make_docs_df(spark, [(1, "a\nb"), (2, "a\nb"), (3, None)]),
    )


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    result_df = queries.repeated_line_chunks(spark, sample_dir)
    assert_same_rows(
        result_df,
        brute_force(
            [
                (row["doc_id"], row["text"])
                for row in read_table_rows(sample_dir, "documents")
            ]
        ),
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))
