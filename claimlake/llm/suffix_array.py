"""Suffix array construction by prefix doubling (Manber and Myers, 1993) for a single index shard of bounded size."""

import numpy as np

from claimlake.llm.arrays import run_start_mask

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1
END = 0


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of ``symbols``, with the suffixes in lexicographic order.

    ``symbols`` holds concatenated texts of positive integers, each terminated by `END`. Suffixes that are equal up to
    their terminator are ordered by position, so comparisons never cross a text boundary.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols, not {size}")
    position_bits = size.bit_length()
    keys, is_terminated, prefix_length = _pack_prefix_keys(symbols, 63 - position_bits)
    suffix_array = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    positions = slots = np.arange(size)
    while len(positions):
        keys <<= position_bits
        keys |= positions
        keys.sort()
        positions = keys & (2**position_bits - 1)
        keys >>= position_bits
        is_group_start = run_start_mask(keys)
        if is_terminated is not None:
            is_group_start |= is_terminated[positions]
            is_terminated = None
        suffix_array[slots] = positions
        group_rank = np.maximum.accumulate(slots * is_group_start)
        rank[positions] = group_rank
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions, slots = positions[tied], slots[tied]
        keys = group_rank[tied] << position_bits | rank[positions + prefix_length]
        prefix_length *= 2
    return suffix_array


def _pack_prefix_keys(
    symbols: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into a sort key, up to 8.

    Returns the keys, a mask of the prefixes that reach their terminator, and the prefix length.
    """
    dense_codes = np.cumsum(np.bincount(symbols) > 0) - 1
    symbol_bits = max(int(dense_codes[-1]).bit_length(), 1)
    prefix_length = min(key_bits // symbol_bits, 8)
    encoded = dense_codes[symbols]
    in_text = symbols != END
    keys, is_terminated = encoded.copy(), ~in_text
    for step in range(1, prefix_length):
        keys[:-1] = encoded[:-1] << (step * symbol_bits) | keys[1:] * in_text[:-1]
        is_terminated[:-1] |= is_terminated[1:]
    return keys, is_terminated, prefix_length
