"""Exact set membership as a column expression, using a Bloom filter cascade built only from DataFrame functions.

Based on Larisch et al., "CRLite" (IEEE S&P 2017). The first level holds the members. The second holds the first level's
false positives in the universe, the third the second level's false positives among the members, and so on until none
remain. A key is a member if the first level to reject it is even-numbered, counting from one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.sources.scratch import ScratchTables

# Each level costs a few Spark jobs, so prefer a few levels with a low false positive rate to many small ones.
_FALSE_POSITIVE_RATE = 1 / 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, using ``hashes`` hash functions seeded with ``seed``."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, false_positive_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter from the ``n_keys`` values in the ``key`` column, sized for ``false_positive_rate``."""
        n_hashes = math.ceil(-math.log2(false_positive_rate))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        empty_filter = cls((0,) * n_words, n_hashes, seed)
        bits = keys.select(
            F.explode(
                F.transform(
                    empty_filter._probes(),
                    lambda probe: empty_filter._bit(F.col("key"), probe),
                )
            ).alias("bit")
        )
        words = dict(
            bits.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
            .collect()
        )
        return cls(
            tuple(words.get(word_index, 0) for word_index in range(n_words)),
            n_hashes,
            seed,
        )

    def accepts(self, key: Column) -> Column:
        """Test whether all bits for ``key`` are set. The words enter the plan as one string literal, parsed once."""
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_set(probe: Column) -> Column:
            bit = self._bit(key, probe)
            return F.getbit(F.get(words, F.shiftright(bit, 6)), bit % 64) == 1

        return F.forall(self._probes(), is_set)

    def _probes(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _bit(self, key: Column, probe: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), probe, key), F.lit(64 * len(self.words))
        ).cast("int")


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys in the universe it was built from. Results for other keys are undefined."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade for the distinct ``members`` of ``universe``. Both need a non-null ``key`` column.

        The first level yields about as many false positives as there are members. So for ``m`` members among ``u``
        keys the cascade takes about ``1.44 * m * (log2(u / m) + 6)`` bits: under 10 bytes per member for any corpus.
        """
        n_keys = members.count()
        if not n_keys:
            return cls(())
        levels = [
            BloomFilter.of(
                members,
                n_keys,
                min(n_keys / max(universe.count(), 1), _FALSE_POSITIVE_RATE),
                seed=0,
            )
        ]
        candidates = universe.filter(levels[0].accepts(F.col("key"))).select(
            "key", F.lit(False).alias("member")
        )
        labelled_keys = (
            candidates.union(members.select("key", F.lit(True)))
            .groupBy("key")
            .agg(F.max("member").alias("member"))
        )
        with ScratchTables() as scratch:
            false_positives, previous_keys = scratch.add(
                labelled_keys.filter("NOT member").select("key")
            ), members.select("key")
            while n_keys := false_positives.count():
                levels.append(
                    BloomFilter.of(
                        false_positives, n_keys, _FALSE_POSITIVE_RATE, seed=len(levels)
                    )
                )
                false_positives, previous_keys = (
                    scratch.add(previous_keys.filter(levels[-1].accepts(F.col("key")))),
                    false_positives,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The key must belong to the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member
