"""Line-level deduplication over sliding-window chunks, using only built-in DataFrame functions.

A chunk starts at every line, so a repeated passage produces the same chunks regardless of the surrounding text, and
the boundaries of a removed passage depend only on its content.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.documents import DOCUMENT_KEY, to_keyed_documents, restore_columns
from claimlake.operators.projection import with_columns_once
from claimlake.operators.skew import join_lookup
from claimlake.sources.scratch import materialize

_LINES_SQL = "IF(text != '', split(text, chr(10)), array())"


def remove_repeated_line_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Remove every run of ``window`` or more lines that already appeared in the same or an earlier document.

    Lines are split on line feeds. Any ``window`` consecutive lines form a chunk, which is a duplicate if an identical
    chunk ends before it starts. A long run of one repeated line therefore keeps its first chunk, and the first
    occurrence of a line is always kept. Chunks are grouped by fingerprint and then compared byte by byte, so hash
    collisions never cause a removal. Overlapping duplicates are merged, then removed and counted as one chunk.

    Replaces text with the deduplicated text and adds n_lines, n_removed_lines and n_removed_chunks. Single-line texts
    and whitespace-only merged chunks are always kept. A null text stays null and, like an empty one, has no lines; a
    later copy of an entire text becomes empty. Long texts are never truncated. Duplicate rows are not deduplicated
    against each other; see `documents` for the handling of duplicate rows, ties and pass-through columns.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    keyed_df = to_keyed_documents(docs)
    chunk_starts = (
        f"filter(sequence(0, size(lines)), at -> at + {window} <= size(lines))"
    )
    chunk_contents = F.expr(
        rf"transform({chunk_starts}, at -> array_join(slice(lines, at + 1, {window}), '\n'))"
    )
    lines_df = _with_materialised_arrays(keyed_df.drop("row"), lines=_LINES_SQL)
    chunks_df = lines_df.select(
        *DOCUMENT_KEY, F.posexplode(chunk_contents).alias("number", "content")
    )
    first_occurrences_df = materialize(_find_first_occurrences(chunks_df))

    annotated_df = _with_materialised_arrays(
        join_lookup(keyed_df, first_occurrences_df, DOCUMENT_KEY, "left"),
        lines=_LINES_SQL,
    )
    # A chunk that overlaps its own first occurrence is not a duplicate: removing it would truncate that occurrence.
    is_equal = f"slice(lines, at + 1, {window}) = slice(lines, first + 1, {window})"
    overlapping_starts = (
        f"filter(sequence(first, first + {window - 1}), at -> at = first OR {is_equal})"
    )
    retained_starts = (
        f"flatten(transform(coalesce(firsts, array()), first -> {overlapping_starts}))"
    )
    annotated_df = _remove_duplicate_chunks(
        _with_materialised_arrays(
            annotated_df,
            repeats=f"sort_array(array_except({chunk_starts}, {retained_starts}))",
        ),
        window,
    )
    deduplicated_df = annotated_df.selectExpr(
        "row",
        r"IF(text IS NULL, NULL, array_join(kept, '\n')) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(kept)) AS n_removed_lines",
        "bigint(size(removed)) AS n_removed_chunks",
    )
    return restore_columns(deduplicated_df, docs, deduplicated_df.columns[1:])


def _remove_duplicate_chunks(df: DataFrame, window: int) -> DataFrame:
    """Merge the chunks starting at ``repeats`` into ``removed`` (start, end) spans; add the other lines as ``kept``."""
    first_chunk_starts = (
        f"filter(repeats, (at, n) -> IF(n = 0, true, at - repeats[n - 1] >= {window}))"
    )
    last_chunk_starts = f"filter(repeats, (at, n) -> IF(n = size(repeats) - 1, true, repeats[n + 1] - at >= {window}))"
    spans = f"zip_with({first_chunk_starts}, {last_chunk_starts}, (first, last) -> named_struct('start', first, 'end', last + {window}))"
    has_text = r"exists(slice(lines, span.start + 1, span.end - span.start), line -> line RLIKE '\\S')"
    df = _with_materialised_arrays(df, removed=f"filter({spans}, span -> {has_text})")
    gaps = "concat(array(0), removed.end), concat(removed.start, array(size(lines)))"
    return _with_materialised_arrays(
        df,
        kept=f"flatten(zip_with({gaps}, (start, end) -> slice(lines, start + 1, end - start)))",
    )


def _with_materialised_arrays(df: DataFrame, **columns: str) -> DataFrame:
    """Add array columns evaluated once per row. If inlined into later lambdas, they would be recomputed per element."""
    return with_columns_once(
        df, {name: F.expr(expression) for name, expression in columns.items()}
    )


def _find_first_occurrences(chunks_df: DataFrame) -> DataFrame:
    """Return, per document, the indices of the chunks that are first occurrences.

    Partial aggregation emits one row per distinct chunk per task, and chunks are never used as a join key, so even a
    chunk shared by a third of all documents causes no skew.
    """
    by_content = chunks_df.groupBy(
        F.xxhash64("content").alias("fingerprint"), "content"
    )
    first_occurrences_df = by_content.agg(
        F.min(F.struct(*DOCUMENT_KEY, "number")).alias("first")
    ).select("first.*")
    return first_occurrences_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("number").alias("firsts")
    )
