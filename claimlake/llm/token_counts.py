"""Token counting under a unigram model, using a trie to share the Viterbi computation across pre-tokens.

A unigram tokenizer picks the most probable segmentation of a text into vocabulary pieces. The best score at a position
depends only on the preceding bytes, so pre-tokens with a common prefix share those scores. Each task inserts a block's
distinct pre-tokens into a trie, computes one forward score per node, stores the token count at each terminal node and
sums the counts per document. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimlake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from claimlake.llm.documents import to_keyed_documents, map_blocks, restore_columns
from claimlake.llm.texts import Texts, Words

# Costs are quantised to multiples of this many nats, so sums are exact and floating-point error cannot affect ties.
COST_STEP = 2**-12
_STRIDE = 2**16


def read_sentencepiece(model_file: str) -> dict[str, float]:
    """Load the log probability of each non-special SentencePiece piece, replacing word boundary markers with spaces.

    Unigram models store log probabilities directly. BPE models store only ranks, so probabilities are assigned by
    Zipf's law, which gives a close estimate of the model's actual token counts.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, log_probabilities: Mapping[str, float]) -> DataFrame:
    """Count the tokens in the most probable segmentation of each text into the pieces in ``log_probabilities``.

    As in SentencePiece, each text is prefixed with a space; no other normalisation is applied. Any byte can fall back
    to a single-byte token, which costs ten nats more than the rarest piece. Ties go to the segmentation with the fewest
    tokens. Pre-tokens are split only between bytes that are never adjacent in a piece, so this does not affect counts.

    Adds the columns n_bytes, n_pretokens and n_tokens, all 0 for a null or empty text. Texts and pre-tokens are never
    truncated. Rows are processed independently, so duplicate rows and ids have no effect. Other columns pass through.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        vars(PieceVocabulary.of(log_probabilities))
    )

    def count_block_tokens(block: pa.RecordBatch) -> list:
        texts = Texts.of(block["text"])
        vocabulary = PieceVocabulary(**broadcast_vocabulary.value)
        pretokens = vocabulary.pretokens(texts)
        codes, distinct_pretokens = pretokens.encode()
        token_counts = PrefixTrie.of(distinct_pretokens).terminal_counts(vocabulary)[
            codes
        ]
        return [
            texts.lengths,
            pretokens.counts,
            np.diff(lengths_to_offsets(token_counts)[pretokens.offsets]),
        ]

    schema = "n_bytes bigint, n_pretokens bigint, n_tokens bigint"
    counts = map_blocks(
        to_keyed_documents(docs).select("row", "text"),
        count_block_tokens,
        schema,
        keep=["row", "text"],
        block_bytes=2**22,
    )
    return restore_columns(counts, docs, counts.columns[1:])


def token_totals(counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the output of `count_tokens` by ``keys`` into document, byte and token totals and bytes per token."""
    sums = [F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")]
    totals = counts.groupBy(*keys).agg(F.count("*").alias("n_docs"), *sums)
    return totals.withColumn("bytes_per_token", F.try_divide("n_bytes", "n_tokens"))


@dataclass(frozen=True)
class PieceVocabulary:
    """A vocabulary stored as a state machine that matches pieces backwards from the end of a prefix.

    State 0 is the initial state. The transition from ``state`` on ``byte`` leads to 1 plus the index of
    ``256 * state + byte`` in ``steps``. ``costs`` is infinite for states that do not complete a piece.
    ``joined[256 * a + b]`` is true if byte ``b`` directly follows byte ``a`` in any piece.
    """

    steps: pd.Index
    costs: np.ndarray
    byte_cost: float
    joined: np.ndarray

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> PieceVocabulary:
        """Build the vocabulary from a mapping of pieces to log probabilities."""
        transitions = {}
        piece_costs = {}
        bigram_mask = np.zeros(2**16, bool)
        for piece, log_probability in log_probabilities.items():
            piece_bytes, state = piece.encode(), 0
            for byte in reversed(piece_bytes):
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            piece_costs[state] = round(-log_probability / COST_STEP)
            for first, second in zip(piece_bytes, piece_bytes[1:]):
                bigram_mask[256 * first + second] = True
        costs = np.array(
            [piece_costs.get(state, np.inf) for state in range(len(transitions) + 1)],
            float,
        )
        byte_cost = max(piece_costs.values(), default=0) + 10 / COST_STEP
        return cls(
            pd.Index(list(transitions), dtype="int64"), costs, byte_cost, bigram_mask
        )

    def pretokens(self, texts: Texts) -> Words:
        """Prefix each non-empty text with a space and split it at every boundary that no piece can span."""
        is_nonempty = texts.lengths > 0
        data = np.insert(texts.data, texts.offsets[:-1][is_nonempty], ord(" "))
        offsets = texts.offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(
            data,
            boundaries[:-1],
            np.diff(boundaries),
            np.searchsorted(boundaries, offsets),
        )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct pre-token prefix, numbered in level order from the root (node 0)."""

    depths: np.ndarray
    parents: np.ndarray
    last_bytes: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, pretokens: pa.Array) -> PrefixTrie:
        """Build a trie from distinct, non-empty ``pretokens``.

        In sorted order, each pre-token adds only the nodes beyond its common prefix with the previous one.
        """
        order = pc.sort_indices(pretokens).to_numpy().astype(np.int64)
        words = Texts.of(pretokens.take(order))
        lengths = words.lengths
        lcp_lengths = _adjacent_common_prefix_lengths(words)
        node_keys = np.sort(
            np.append(
                0,
                concat_ranges(lcp_lengths + 1, lengths - lcp_lengths) << 32
                | parent_indices(lengths - lcp_lengths),
            )
        )
        depths = node_keys >> 32
        first_word = node_keys & (2**32 - 1)
        last_bytes = np.append(
            0, words.data[words.offsets[first_word[1:]] + depths[1:] - 1]
        )
        terminals = np.empty(len(order), np.int64)
        terminals[order] = np.searchsorted(
            node_keys, lengths << 32 | np.arange(len(order))
        )
        return cls(
            depths,
            np.searchsorted(node_keys, node_keys - 2**32, "right") - 1,
            last_bytes,
            terminals,
        )

    def terminal_counts(self, vocabulary: PieceVocabulary) -> np.ndarray:
        """Return the number of tokens in the best segmentation of each pre-token."""
        # NumPy orders complex numbers by real part, then imaginary part: here by cost, then by token count.
        forward_scores = np.zeros(len(self.depths), complex)
        for batch_start in range(1, len(forward_scores), _STRIDE):
            nodes = np.arange(
                batch_start, min(batch_start + _STRIDE, len(forward_scores))
            )
            offsets, start_nodes, token_scores = self._last_tokens(nodes, vocabulary)
            level_starts = np.flatnonzero(run_start_mask(self.depths[nodes])).tolist()
            for start, end in zip(level_starts, [*level_starts[1:], len(nodes)]):
                candidates = slice(offsets[start], offsets[end])
                scores = (
                    forward_scores[start_nodes[candidates]] + token_scores[candidates]
                )
                forward_scores[batch_start + start : batch_start + end] = (
                    np.minimum.reduceat(scores, offsets[start:end] - offsets[start])
                )
        return forward_scores.imag[self.terminals].astype(np.int64)

    def _last_tokens(
        self, nodes: np.ndarray, vocabulary: PieceVocabulary
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the candidate tokens that end at each of ``nodes``.

        Returns the list offsets per node, the ancestor node preceding each token, and each token's score.
        """
        matches = [
            (nodes, self.parents[nodes], np.full(len(nodes), vocabulary.byte_cost))
        ]
        end_nodes = nodes
        start_nodes = nodes
        states = np.zeros_like(nodes)
        while len(end_nodes):
            states = (
                vocabulary.steps.get_indexer(
                    256 * states + self.last_bytes[start_nodes]
                )
                + 1
            )
            start_nodes = self.parents[start_nodes]
            costs = vocabulary.costs[states]
            complete = np.flatnonzero((states > 0) & (costs < np.inf))
            matches.append(
                (end_nodes[complete], start_nodes[complete], costs[complete])
            )
            active = np.flatnonzero((states > 0) & (start_nodes > 0))
            end_nodes = end_nodes[active]
            start_nodes = start_nodes[active]
            states = states[active]
        end_nodes, start_nodes, costs = map(np.concatenate, zip(*matches))
        order = np.argsort(end_nodes, kind="stable")
        return (
            lengths_to_offsets(np.bincount(end_nodes - nodes[0])),
            start_nodes[order],
            costs[order] + 1j,
        )


def _adjacent_common_prefix_lengths(words: Texts) -> np.ndarray:
    """Return the byte length of the longest common prefix (LCP) of each word and the previous word."""
    lcp_lengths = np.zeros(len(words), np.int64)
    lcp_lengths[1:] = np.minimum(words.lengths[1:], words.lengths[:-1])
    word_indices = parent_indices(lcp_lengths)
    positions = concat_ranges(np.zeros_like(lcp_lengths), lcp_lengths)
    mismatches = np.flatnonzero(
        words.data[words.offsets[word_indices] + positions]
        != words.data[words.offsets[word_indices - 1] + positions]
    )
    np.minimum.at(lcp_lengths, word_indices[mismatches], positions[mismatches])
    return lcp_lengths
