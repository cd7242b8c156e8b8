"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import xxhash

from tests.support import collect_rows

SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Names that collide with intermediate or output columns, or that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "doc",
        "variant",
        "row",
        "key",
        "start",
        "count",
        "lines",
        "chunks",
        "marks",
        "rate",
        "lot",
        "digest",
        "set",
    ),
    *(
        "n_bytes",
        "n_words",
        "n_lines",
        "n_tokens",
        "component_id",
        "score",
        "COPY",
        "a.b",
        "c`d",
    ),
]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_docs_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) pairs."""
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=SCHEMA
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def sort_distinct_docs(rows) -> list:
    """Return the distinct (doc_id, text) pairs, sorted by doc_id (nulls last), then by Spark's xxhash64 of the text."""

    def sort_key(row):
        digest = 42 if row[1] is None else xxhash.xxh64_intdigest(row[1].encode(), 42)
        return row[0] is None, row[0] or 0, digest - 2**64 * (digest >= 2**63)

    return sorted(set(rows), key=sort_key)


def assert_other_columns_pass_through(operator, df) -> None:
    """Assert that conflicting column names do not affect results and that non-output columns pass through unchanged."""
    baseline = collect_rows(operator(df))
    extra_cols = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    actual = collect_rows(
        operator(
            df.selectExpr(
                "*", *[f"'mine' AS `{name.replace('`', '``')}`" for name in extra_cols]
            )
        )
    )
    expected = [
        row | {name: "mine" for name in extra_cols if name.lower() not in row}
        for row in baseline
    ]
    assert baseline and sorted(map(_canonical, actual)) == sorted(
        map(_canonical, expected)
    )


def _canonical(row: dict) -> str:
    return repr(sorted(row.items()))
