"""Detect and remove benchmark contamination, using one FM-index per shard of the training corpus.

The corpus is never shuffled. Each task indexes the words of a few megabytes of documents at a time, runs a backward
search for the benchmark phrases, locates their occurrences and merges them into removal spans.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    distinct,
    flatten,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_span_list_array,
)
from claimlake.llm.documents import (
    NOT_ALPHANUMERIC,
    SPANS_TYPE,
    apply_passes,
    to_keyed_documents,
    map_blocks,
    restore_columns,
)
from claimlake.llm.fm_index import FMIndex
from claimlake.llm.suffix_array import END, MAX_SYMBOLS
from claimlake.llm.texts import Texts, Words

_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, removed_spans {SPANS_TYPE}, clean_text string"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_words: int = 2**19,
    part_bytes: int = 2**22,
) -> DataFrame:
    """Find and remove text in ``docs`` that matches a phrase from ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's phrases are its
    n-grams of ``window`` words; a shorter item with at least one word is a single phrase.

    Adds n_words, n_hit, item_ids (matched items, as sorted strings), removed_spans (half-open byte offsets from the
    first to the last word of each run of matched words), clean_text (the text without those spans) and contaminated.
    Null text has no words and stays null. Duplicate items count once; an item with a null ID still matches but is not
    listed. Rows are processed independently, so duplicate rows and IDs do not matter. A text longer than
    ``shard_words`` words is indexed in overlapping shards, which does not affect the result.

    The benchmark is broadcast in parts of about ``part_bytes`` of text, and each part takes one pass over the corpus.
    """
    if window < 1 or not 0 < shard_words <= MAX_SYMBOLS - window:
        raise ValueError(
            f"window and shard_words must be positive and add up to at most {MAX_SYMBOLS}"
        )
    parts = _partition_benchmark(benchmark, part_bytes)
    empty_match_exprs = [
        "CAST(array() AS array<string>) AS item_ids",
        f"CAST(array() AS {SPANS_TYPE}) AS removed_spans",
    ]
    passes = (
        partial(_search, items=items, window=window, shard_words=shard_words)
        for items in parts
    )
    result_df = apply_passes(
        to_keyed_documents(docs).selectExpr("row", "text", *empty_match_exprs), passes
    )
    result_df = result_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
            "contaminated": result_df.n_hit > 0,
        }
    )
    return restore_columns(result_df, docs, result_df.columns[1:])


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark texts and their item_ids, hash-partitioned into parts of about ``part_bytes``.

    Items are partitioned before grouping, so the IDs of a heavily duplicated text are also split across parts.
    """
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(",", "item_id", "text")))
    ).first()[0]
    n_parts = max(math.ceil((total_bytes or 0) / part_bytes), 1)
    for part_id in range(n_parts):
        part_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part_id
        )
        yield part_df.groupBy("text").agg(
            F.collect_set("item_id").alias("item_ids")
        ).toArrow()


def _search(
    found: DataFrame, items: pa.Table, window: int, shard_words: int
) -> DataFrame:
    """Run one search pass over the corpus for one part of the benchmark."""
    phrases = found.sparkSession.sparkContext.broadcast(
        _build_phrase_index(items, window)
    )
    search = partial(
        _search_block, phrases=phrases, window=window, shard_words=shard_words
    )
    return map_blocks(
        found.select("row", "text", "item_ids", "removed_spans"),
        search,
        _RESULT_SCHEMA,
        keep=["row", "text"],
    )


def _build_phrase_index(items: pa.Table, window: int) -> dict:
    """Index the distinct phrases in ``items`` as spans over a token ID array, with the items containing each phrase."""
    words = _words(Texts.of(items["text"].combine_chunks()))
    token_ids, vocabulary = words.encode()
    phrase_lengths = np.minimum(words.counts, window)
    phrase_counts = np.where(phrase_lengths > 0, words.counts - phrase_lengths + 1, 0)
    item_indices = parent_indices(phrase_counts)
    starts = concat_ranges(words.offsets[:-1], phrase_counts)
    ends = starts + phrase_lengths[item_indices]

    positions = starts[:, None] + np.arange(window)
    padded_ngrams = np.where(
        positions < ends[:, None],
        np.append(token_ids, np.zeros(window, token_ids.dtype))[positions],
        -1,
    )
    _, first_indices, phrase_ids = np.unique(
        padded_ngrams, axis=0, return_index=True, return_inverse=True
    )
    phrase_item_pairs = distinct(phrase_ids << 32 | item_indices)
    return {
        "vocabulary": vocabulary,
        "codes": token_ids,
        "starts": starts[first_indices],
        "ends": ends[first_indices],
        "items": to_list_array(
            phrase_item_pairs & (2**32 - 1), phrase_item_pairs >> 32, len(first_indices)
        ),
        "item_ids": items["item_ids"].combine_chunks(),
    }


def _words(texts: Texts) -> Words:
    return texts.lower().words(NOT_ALPHANUMERIC)


def _search_block(
    block: pa.RecordBatch, phrases: Broadcast, window: int, shard_words: int
) -> list:
    """Search one block of documents and merge the matches with those from previous passes."""
    phrases = phrases.value
    texts = Texts.of(block["text"])
    words = _words(texts)
    phrase_ids, positions = _find_occurrences(words, phrases, window, shard_words)
    # Positions include the END sentinel after each text, which also stops spans merging across adjacent documents.
    text_starts = lengths_to_offsets(words.counts + 1)
    item_ids = _merge_item_ids(
        block["item_ids"],
        np.searchsorted(text_starts, positions, "right") - 1,
        phrase_ids,
        phrases,
    )

    previous_spans, span_counts = flatten(block["removed_spans"])
    row_indices = parent_indices(span_counts)
    previous_spans = [
        np.searchsorted(words.starts, texts.offsets[row_indices] + bound.to_numpy())
        + row_indices
        for bound in previous_spans.flatten()
    ]
    phrase_lengths = phrases["ends"][phrase_ids] - phrases["starts"][phrase_ids]
    start_positions, ends = merge_spans(
        np.append(positions, previous_spans[0]),
        np.append(positions + phrase_lengths, previous_spans[1]),
    )

    row_indices = np.searchsorted(text_starts, start_positions, "right") - 1
    n_hit = np.bincount(row_indices, ends - start_positions, len(texts)).astype(
        np.int64
    )
    last_word_indices = ends - row_indices - 1
    starts = words.starts[start_positions - row_indices]
    ends = words.starts[last_word_indices] + words.lengths[last_word_indices]
    spans = to_span_list_array(
        starts - texts.offsets[row_indices],
        ends - texts.offsets[row_indices],
        row_indices,
        len(texts),
    )
    clean_text = pc.if_else(
        block["text"].is_valid(),
        texts.without(starts, ends).to_arrow().view(pa.string()),
        None,
    )
    return [words.counts, n_hit, item_ids, spans, clean_text]


def _find_occurrences(
    words: Words, phrases: dict, window: int, shard_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase ID and position of each phrase occurrence in ``words``."""
    token_ids, vocabulary = words.encode()
    symbols = np.insert(token_ids + 1, words.offsets[1:], END)
    query_symbols = (
        pc.index_in(phrases["vocabulary"], vocabulary).fill_null(-1).to_numpy() + 1
    )[phrases["codes"]]
    matches = []
    for shard_start in range(0, len(symbols), shard_words):
        index = FMIndex(
            np.append(
                symbols[shard_start : shard_start + shard_words + window - 1],
                np.int32(END),
            )
        )
        phrase_ids, positions = index.find(
            query_symbols, phrases["starts"], phrases["ends"]
        )
        matches.append(
            np.stack([phrase_ids, shard_start + positions])[:, positions < shard_words]
        )
    return tuple(np.concatenate(matches, axis=1))


def _merge_item_ids(
    previous_item_ids: pa.ListArray,
    row_indices: np.ndarray,
    phrase_ids: np.ndarray,
    phrases: dict,
) -> pa.ListArray:
    """Combine each row's ``previous_item_ids`` with the IDs of the items whose phrases occur in that row."""
    hits = distinct(row_indices << 32 | phrase_ids)
    item_indices, counts = flatten(phrases["items"].take(hits & (2**32 - 1)))
    hits = distinct(np.repeat(hits >> 32, counts) << 32 | item_indices.to_numpy())
    new_ids, counts = flatten(phrases["item_ids"].take(hits & (2**32 - 1)))
    old_ids, old_counts = flatten(previous_item_ids)
    row_indices = np.concatenate(
        [parent_indices(old_counts), np.repeat(hits >> 32, counts)]
    )
    order = np.argsort(row_indices)
    ids = pa.concat_arrays([old_ids.cast(pa.string()), new_ids.cast(pa.string())])
    return to_list_array(ids.take(order), row_indices[order], len(previous_item_ids))
