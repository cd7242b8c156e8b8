"""Exact arithmetic on monetary amounts.

Sums of doubles depend on row order, and Spark rounds decimal quotients before the caller can apply its own rounding.
Reports that rank or round therefore use integer cents and round with integer division.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")
_CENTS_TYPE = "decimal(28,0)"
_INTEGER_TYPE = "decimal(38,0)"
_LARGE_CENTS, _VAST_CENTS = 10**10, 10**18
# Amounts at or above this threshold overflow the decimal type used for cents.
_EXCESS_THRESHOLD_EUROS = 1e26
# Totals below this many cents can be scaled for rounding without overflow.
_MAX_SCALABLE_CENTS = 1e32


def finite_or_null(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return F.when(F.abs(amount) < INFINITY, amount)


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding its decimal value half away from zero.

    The result is null unless the amount's magnitude is below 1e26.
    """
    return F.coalesce(_to_cents_fast(amount).cast(_CENTS_TYPE), _to_cents_exact(amount))


def total_cents(amount: Column) -> Column:
    """Aggregate `cents` into an exact sum. Summing three longs per row is much faster than summing one decimal."""
    fast_cents = _to_cents_fast(amount)
    exact_cents = _to_cents_exact(amount)
    is_large = F.abs(amount) >= _LARGE_CENTS / 200
    low = F.sum(
        F.coalesce(
            fast_cents % _LARGE_CENTS, (exact_cents % _LARGE_CENTS).cast("bigint")
        )
    )
    middle, high = (
        F.sum(
            F.when(is_large, F.call_function("div", digits, F.lit(unit))).otherwise(0)
        ).cast("decimal(19,0)")
        * unit
        for digits, unit in (
            (exact_cents % _VAST_CENTS, _LARGE_CENTS),
            (exact_cents, _VAST_CENTS),
        )
    )
    return high + middle + low


@dataclass(frozen=True)
class MoneyTotal:
    """A sum of finite amounts of any size, stored as exact ``cents`` plus ``excess`` euros for amounts of 1e26 or more.

    Each component is null if no amount contributes to it. Results are exact unless there is an excess, in which case
    they fall back to double precision.
    """

    cents: Column
    excess: Column

    @classmethod
    def of(cls, amount: Column) -> MoneyTotal:
        """Sum ``amount`` over a group."""
        return cls(
            total_cents(amount),
            F.sum(
                F.when(F.abs(amount) >= _EXCESS_THRESHOLD_EUROS, finite_or_null(amount))
            ),
        )

    @classmethod
    def named(cls, name: str) -> MoneyTotal:
        """Read a total from a struct column created by `alias`."""
        return cls(F.col(f"{name}.cents"), F.col(f"{name}.excess"))

    def alias(self, name: str) -> Column:
        """Pack both components into a named struct column."""
        return F.struct(self.cents.alias("cents"), self.excess.alias("excess")).alias(
            name
        )

    def map(self, function: Callable[[Column], Column]) -> MoneyTotal:
        """Apply an aggregate or window ``function`` to both components."""
        return MoneyTotal(function(self.cents), function(self.excess))

    @property
    def euros(self) -> Column:
        """The total in euros as a double, or null if there are no amounts."""
        return F.coalesce(
            euros(self.cents) + self.excess, euros(self.cents), self.excess
        )

    @property
    def order(self) -> Column:
        """A sort key that orders by the exact total, with null totals lowest."""
        return F.struct(self.euros, F.zeroifnull(self.excess), F.zeroifnull(self.cents))

    def mean(self, count: Column) -> Column:
        """Return the mean over ``count`` amounts, rounded to the cent."""
        approx = F.round(F.try_divide(self.euros, count), 2)
        return F.when(self._is_exact, mean_amount(self.cents, count)).otherwise(approx)

    def percentage_of(self, total: MoneyTotal) -> Column:
        """Return this value as a percentage of ``total``, rounded to 2 decimals, or null if ``total`` is 0."""
        approx = F.round(F.try_divide(self.euros, total.euros) * 100, 2)
        return F.when(
            self._is_exact & total._is_exact, percentage(self.cents, total.cents)
        ).otherwise(approx)

    def change_from(self, previous: MoneyTotal) -> Column:
        """Return the percentage change from ``previous``, rounded to 2 decimals, or null if ``previous`` is 0."""
        exact = percentage(self.cents - previous.cents, previous.cents)
        approx = F.round((F.try_divide(self.euros, previous.euros) - 1) * 100, 2)
        return F.when(self._is_exact & previous._is_exact, exact).otherwise(approx)

    @property
    def _is_exact(self) -> Column:
        return (F.zeroifnull(self.excess) == 0) & (
            F.abs(self.cents) < _MAX_SCALABLE_CENTS
        )


def euros(amount_cents: Column) -> Column:
    """Convert cents to euros as a double."""
    return amount_cents.cast("double") / 100


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, *, half_even: bool = False
) -> Column:
    """Divide two integers and round the exact quotient to ``scale`` decimals. Return null if the denominator is 0.

    Ties round away from zero, or to the nearest even digit if ``half_even`` is set.
    """
    return _rounded_quotient(
        numerator.cast(_INTEGER_TYPE) * 10**scale, denominator, half_even
    ) / float(10**scale)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for integer inputs, rounded exactly to 2 decimals, or null if ``total`` is 0."""
    return rounded_ratio(part.cast(_INTEGER_TYPE) * 100, total, 2)


def mean_amount(total_cents: Column, count: Column) -> Column:
    """Return the mean in euros of ``count`` amounts that sum to ``total_cents``, rounded exactly to the cent."""
    return euros(rounded_ratio(total_cents, count, 0))


def shortest_text(amount: Column) -> Column:
    """Format a positive amount as its shortest round-trip string: 60000.0, 60000.25, 25000000.0, 1e+16, inf."""
    fixed_point = F.regexp_replace(
        amount.try_cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0*\z", "$1"
    )
    candidates = [
        F.format_string(f"%.{decimals}e", amount) for decimals in (14, 15, 16)
    ]
    scientific = F.coalesce(
        *[F.when(text.try_cast("double") == amount, text) for text in candidates]
    )
    return (
        F.when(amount == INFINITY, "inf")
        .when((amount >= 1e-4) & (amount < 1e16), fixed_point)
        .otherwise(F.regexp_replace(scientific, r"\.?0*e", "e"))
    )


def _to_cents_fast(amount: Column) -> Column:
    """Convert to cents using doubles. Return null if the amount is too large or too near a half cent to be reliable."""
    scaled = amount * 100
    rounded = F.rint(scaled)
    return F.when(
        (F.abs(scaled) < _LARGE_CENTS) & (F.abs(scaled - rounded) < 0.49),
        rounded.cast("bigint"),
    )


def _to_cents_exact(amount: Column) -> Column:
    """Convert any amount below 1e26 to exact cents. Larger amounts are treated as infinite and yield null.

    This is slow because the decimal cast goes through a string.
    """
    return (amount.try_cast("decimal(28,2)") * 100).cast(_CENTS_TYPE)


def _rounded_quotient(
    numerator: Column, denominator: Column, half_even: bool
) -> Column:
    abs_denominator = F.abs(F.when(denominator != 0, denominator.cast(_INTEGER_TYPE)))
    shifted = F.abs(numerator) * 2 + abs_denominator
    rounded = F.call_function("div", shifted, abs_denominator * 2)
    if half_even:
        is_tie_rounded_to_odd = shifted % (abs_denominator * 4) == abs_denominator * 2
        rounded = rounded - is_tie_rounded_to_odd.cast("int")
    signed = F.when((numerator < 0) == (denominator < 0), rounded).otherwise(-rounded)
    # A quotient large enough to overflow a long has no fractional part as a double, so it needs no rounding.
    approx = F.try_divide(numerator.cast("double"), denominator)
    return F.when(F.abs(approx) > 2**62, approx).otherwise(signed)
