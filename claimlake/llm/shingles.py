"""Convert texts to sets of word shingles, sorted in a global order that puts rare shingles first.

Each shingle is encoded as a 64-bit token: the top 4 bits hold its corpus frequency level, the next 6 its inverted length
(unrelated texts tend to share sequences of short words), and the remaining 54 a hash of its words. The probability of
any token collision between distinct shingles of two 10,000-word texts is below 1 in 10^7.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    run_start_mask,
    splitmix64_finalise,
    lengths_to_offsets,
    concat_ranges,
)
from claimlake.llm.documents import WHITE_SPACE, map_blocks
from claimlake.llm.texts import Texts

_HASH_BUCKETS = 2**22
_HASH_BITS, _LENGTH_BITS = 54, 6


def build_shingle_sets(
    texts: Texts, shingle_size: int, frequency_sketch: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle tokens in one flat array, along with the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but fewer than
    ``shingle_size`` produces a single shingle. ``frequency_sketch`` is the output of `build_frequency_sketch`.
    """
    words = texts.lower().words(WHITE_SPACE)
    padded_offsets = lengths_to_offsets(words.counts + shingle_size - 1)
    word_positions = concat_ranges(padded_offsets[:-1], words.counts)
    word_hashes, word_lengths = np.zeros(
        (2, padded_offsets[-1] + shingle_size), np.uint64
    )
    word_hashes[word_positions], word_lengths[word_positions] = (
        words.hashes(),
        words.lengths,
    )
    hashes, lengths = np.zeros((2, padded_offsets[-1]), np.uint64)
    for word_offset in range(shingle_size):
        hashes *= 0x9E3779B97F4A7C15
        hashes += word_hashes[word_offset : word_offset + len(hashes)]
        lengths += word_lengths[word_offset : word_offset + len(hashes)]

    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    max_length = 2**_LENGTH_BITS - 1
    tokens = (
        max_length - np.minimum(lengths[starts], max_length)
    ) << _HASH_BITS | splitmix64_finalise(hashes[starts]) >> (64 - _HASH_BITS)
    if frequency_sketch is not None:
        tokens |= frequency_sketch[_bucket_indices(tokens)].astype(np.uint64) << (
            _HASH_BITS + _LENGTH_BITS
        )

    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    is_first_occurrence = run_start_mask(tokens)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return tokens[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_frequency_sketch(docs: DataFrame, shingle_size: int) -> np.ndarray:
    """Build a 4 MB hash table of approximate shingle document frequencies, quantised to levels 0 to 15.

    Each block emits counts for shingles that occur in more than one of its texts. The sketch only affects shingle
    order, which does not change the join result; a good order keeps boilerplate out of the indexed prefixes.
    """

    def count_shared_shingles(block: pa.RecordBatch) -> list:
        tokens = np.sort(build_shingle_sets(Texts.of(block["text"]), shingle_size)[0])
        buckets, duplicate_counts = np.unique(
            _bucket_indices(tokens[~run_start_mask(tokens)]), return_counts=True
        )
        return [buckets.astype(np.int32), duplicate_counts + 1]

    partial_counts = map_blocks(
        docs.select("text"), count_shared_shingles, "cell int, texts bigint"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("texts").cast("float").alias("texts"))
        .toArrow()
    )
    bucket_counts = np.zeros(_HASH_BUCKETS, np.float32)
    bucket_counts[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    noise_floor = 1 + 2 * np.quantile(bucket_counts, 0.25)
    return np.clip(np.frexp(bucket_counts / noise_floor)[1] // 2, 0, 15).astype(
        np.uint8
    )


def _bucket_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (_HASH_BUCKETS - 1)
