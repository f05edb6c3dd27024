"""Exact decimal arithmetic on prices stored as doubles.

Each price is interpreted as its printed decimal value. Means of such prices often fall exactly on
a rounding tie, and deviations exactly on an alert threshold. With floating-point sums, the result
would then depend on the order in which Spark adds the rows.

Prices are therefore converted to fixed-point *units* (millionths) and summed as integers. Values
that don't fit this representation ("off grid") use a slower decimal path with the same result.
Decimals have a scale of 18 and support prices up to 1e16 and totals up to 9e18; only larger values
fall back to floating point.

Sums of squares would overflow any decimal type. Deviations are therefore estimated in floating
point, and exact ties are detected modulo a prime, which works for any number of rows.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 4

_FIXED_POINT_DECIMALS = 6
_FIXED_POINT_SCALE = 10**_FIXED_POINT_DECIMALS
_UNIT_LITERAL = f"{1 / _FIXED_POINT_SCALE:f}BD"
_ROUNDING_SCALE = 10**DECIMALS
_VALUE_LIMIT = "1e9"
# The exact sums cannot overflow while the sum of absolute values stays below this limit.
_TOTAL_LIMIT = "9e18"
# At or above this limit, adjacent doubles are more than one rounding step apart.
_ROUNDING_LIMIT = "9e11"
# Relative tolerance: larger differences between estimates are not floating-point error.
_FLOAT_TOLERANCE = "1e-11"
_LOW_BITS = 20
_MAX_DECIMALS = 18
# Small enough that a product of three residues, or a sum of trillions, fits in 64 bits.
_PRIME = 1_048_573


class MeanSums(NamedTuple):
    """SQL expressions for the partial aggregates of a mean. They are additive across groups."""

    estimate: str
    divisor: str
    high_units: str
    low_units: str
    off_grid: str
    magnitude: str

    @classmethod
    def of(cls, value: str, weight: str | None = None) -> MeanSums:
        """Build the aggregates for ``sum(value * weight) / sum(weight)`` or an unweighted mean."""
        amount = value
        units = _to_fixed_point(value)
        divisor = f"count({value})"
        decimal = f"try_cast({value} AS DECIMAL(37, 18))"
        if weight:
            amount = f"{value} * {weight}"
            units = f"try_multiply({units}, {weight})"
            divisor = f"sum({weight})"
            full_scale = f"try_cast({value} AS DECIMAL(26, 18)) * int({weight})"
            reduced_scale = f"try_cast({value} AS DECIMAL(27, 8)) * int({weight})"
            decimal = (
                f"coalesce({full_scale}, try_cast({reduced_scale} AS DECIMAL(37, 18)))"
            )
        decimal = f"CASE WHEN {units} IS NULL THEN {decimal} END"
        # Summing the high and low bits separately is twice as fast as summing decimals.
        high_sum = f"try_sum(shiftright({units}, {_LOW_BITS}))"
        low_sum = f"sum({units} & {2**_LOW_BITS - 1})"
        estimate = f"sum({amount})"
        magnitude = f"sum(abs({amount}))"
        return cls(
            estimate, divisor, high_sum, low_sum, f"try_sum({decimal})", magnitude
        )

    def rounded_mean(self) -> Column:
        """Return the mean to four decimals, ties away from zero, or null if the divisor is zero."""
        high_sum = f"CAST({self.high_units} AS DECIMAL(19, 0)) * {2**_LOW_BITS}"
        fixed_point_sum = f"try_cast(({high_sum} + {self.low_units}) * {_UNIT_LITERAL} AS DECIMAL(37, 18))"
        decimal_sum = f"try_cast(coalesce({self.off_grid}, 0) AS DECIMAL(37, 18))"
        estimate = f"try_divide({self.estimate}, {self.divisor})"
        total = f"(coalesce({fixed_point_sum}, 0) + {decimal_sum})"
        exact = _rounded_quotient(total, f"({self.divisor} * {_UNIT_LITERAL})")
        in_range = (
            f"{self.magnitude} < {_TOTAL_LIMIT} AND abs({estimate}) < {_ROUNDING_LIMIT}"
        )
        return F.expr(
            f"coalesce(CASE WHEN {in_range} THEN {exact} END, round({estimate}, {DECIMALS}))"
        )


MEAN_SUM_TYPES = MeanSums(
    "double", "bigint", "bigint", "bigint", "decimal(38,18)", "double"
)


class SquareSums(NamedTuple):
    """SQL partial aggregates for detecting exact ties in deviations, additive like ``MeanSums``."""

    size: str
    total: str
    squares: str

    @classmethod
    def of(cls, value: str) -> SquareSums:
        """Build the aggregates: the count and the residue sums of the values and their squares."""
        residue = _residue(value)
        return cls(
            f"count({value})",
            f"sum({residue})",
            f"sum({residue} * {residue} % {_PRIME})",
        )

    def scatter(self) -> str:
        """Return SQL congruent to ``n * (n - 1)`` times the sample variance, modulo the prime."""
        return f"{_modular_product(self.size, self.squares)} - {_modular_product(self.total, self.total)}"

    def rounded_stddev(self, estimate: str, mean: str) -> Column:
        """Round the standard deviation ``estimate`` to four decimals, exact ties away from zero."""
        floored = f"floor({estimate} * {_ROUNDING_SCALE})"
        tie_residue = _modular_product(
            f"2 * {floored} + 1", f"{10**_MAX_DECIMALS // _ROUNDING_SCALE // 2}"
        )
        tie_distance = f"abs({estimate} - ({floored} + 0.5D) / {_ROUNDING_SCALE})"
        tolerance = f"{_FLOAT_TOLERANCE} * ({estimate} + abs({mean}))"
        is_near_tie = (
            f"{estimate} < {_ROUNDING_LIMIT} AND {tie_distance} <= {tolerance}"
        )
        tie_scatter = _modular_product(
            _modular_product(self.size, f"{self.size} - 1"), tie_residue, tie_residue
        )
        rounded_up = f"CASE WHEN {_modular_product(self.scatter())} = {tie_scatter} THEN ({floored} + 1) / {_ROUNDING_SCALE} END"
        fallback = f"round({estimate}, {DECIMALS})"
        return F.expr(
            f"coalesce(CASE WHEN {is_near_tie} THEN {rounded_up} END, {fallback})"
        )


def difference(left: str, right: str) -> Column:
    """Return ``left - right`` without floating-point error, so 100.03 - 100.01 is 0.02."""
    fixed_point_expr = (
        f"({_to_fixed_point(left)} - {_to_fixed_point(right)}) / {_FIXED_POINT_SCALE}"
    )
    decimal_expr = f"double({_to_decimal(left)} - {_to_decimal(right)})"
    return F.expr(f"coalesce({fixed_point_expr}, {decimal_expr}, {left} - {right})")


def midpoint(left: str, right: str) -> Column:
    """Return the mean of two prices. Pairs with the same decimal mean give the same double."""
    fixed_point_expr = f"({_to_fixed_point(left)} + {_to_fixed_point(right)}) / {2 * _FIXED_POINT_SCALE}"
    decimal_expr = f"double({_to_decimal(left)} + {_to_decimal(right)}) / 2"
    return F.expr(
        f"coalesce({fixed_point_expr}, {decimal_expr}, {left} / 2 + {right} / 2)"
    )


def relative_change(new: str, old: str) -> Column:
    """Return ``(new - old) / old`` for a non-zero ``old``. Equal ratios give the same double."""
    fixed_point_expr = (
        f"({_to_fixed_point(new)} - {_to_fixed_point(old)}) / {_to_fixed_point(old)}"
    )
    return F.expr(f"coalesce({fixed_point_expr}, ({new} - {old}) / {old})")


def log_return(new: str, old: str) -> Column:
    """Return ``ln(new / old)`` for positive prices. Equal ratios give the same double."""
    return F.expr(
        f"coalesce(ln({_to_fixed_point(new)} / {_to_fixed_point(old)}), ln({new}) - ln({old}))"
    )


def exceeds_deviation(value: str, centre: str, spread: str, factor: float) -> Column:
    """Return whether ``spread > 0`` and ``|value - centre| > factor * spread``; never null."""
    fixed_point_expr = f"abs({_to_fixed_point(value)} - {_to_fixed_point(centre)}) > {factor} * {_to_fixed_point(spread)}"
    decimal_expr = f"abs({_to_decimal(value)} - {_to_decimal(centre)}) > {factor} * {_to_decimal(spread)}"
    float_expr = f"abs({value} - {centre}) > {factor} * {spread}"
    return F.expr(
        f"coalesce({spread} > 0 AND coalesce({fixed_point_expr}, {decimal_expr}, {float_expr}), false)"
    )


def round_half_up(value: str) -> Column:
    """Round ``value`` to four decimals, ties away from zero.

    Spark's ``round`` converts through a decimal string, so already rounded values skip it.
    """
    is_rounded = f"rint({value} * {_ROUNDING_SCALE}) / {_ROUNDING_SCALE} = {value}"
    return F.expr(f"if({is_rounded}, {value}, round({value}, {DECIMALS}))")


def rounded_range_pct(high: str, low: str, base: str) -> Column:
    """Return ``100 * (high - low) / base`` to four decimals; null unless ``base`` is positive."""
    scaled_range = f"try_multiply({_to_fixed_point(high)} - {_to_fixed_point(low)}, {100 * _FIXED_POINT_SCALE})"
    fixed_point_expr = _rounded_quotient(scaled_range, _to_fixed_point(base))
    estimate = f"({high} - {low}) / {base} * 100"
    scaled_base = (
        f"(try_cast({base} AS DECIMAL(29, 18)) * {1 / _FIXED_POINT_SCALE / 100:.8f}BD)"
    )
    exact = _rounded_quotient(
        f"({_to_decimal(high)} - {_to_decimal(low)})", scaled_base
    )
    decimal_expr = f"CASE WHEN {base} >= 1e-9 AND abs({estimate}) < {_ROUNDING_LIMIT} THEN {exact} END"
    rounded_pct = (
        f"coalesce({fixed_point_expr}, {decimal_expr}, round({estimate}, {DECIMALS}))"
    )
    return F.expr(f"CASE WHEN {base} > 0 THEN {rounded_pct} END")


def rounded_mean(value: str, weight: str | None = None) -> Column:
    """Aggregate function: return the mean of ``value`` to four decimals, ties away from zero.

    With a 32-bit ``weight``, this is ``sum(value * weight) / sum(weight)``. Rows with a null value
    still contribute their weight, and the result is null when the weights sum to zero.
    """
    return MeanSums.of(value, weight).rounded_mean()


def rounded_stddev(value: str) -> Column:
    """Aggregate function: return the sample stddev to four decimals, ties away from zero."""
    mean = f"try_divide(sum({value}), count({value}))"
    return SquareSums.of(value).rounded_stddev(f"stddev_samp({value})", mean)


def moments(
    value: str,
    over: Callable[[Column], Column] = lambda aggregate: aggregate,
    sum_over: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> Column:
    """Aggregate function: return a struct of ``count``, ``mean``, ``stddev`` and residue sums.

    ``is_outlier`` needs the residue sums to detect exact ties.

    When used over a window, ``over`` applies the frame to the floating-point aggregates and
    ``sum_over`` to the integer sums, which can be computed as differences of running totals.
    """
    count, total, squares = (
        sum_over(F.expr(agg_expr)) for agg_expr in SquareSums.of(value)
    )
    return F.struct(
        count.alias("count"),
        over(F.avg(value)).alias("mean"),
        over(F.stddev_samp(value)).alias("stddev"),
        total.alias("total"),
        squares.alias("squares"),
    )


def is_outlier(value: str, stats_col: str, sigmas: float) -> Column:
    """Return whether ``value`` is more than ``sigmas`` standard deviations from the sample mean.

    ``stats_col`` names a ``moments`` struct. A sample with zero variance has no outliers.
    """
    count, mean, stddev, total = (
        f"{stats_col}.{f}" for f in ("count", "mean", "stddev", "total")
    )
    excess = f"abs({value} - {mean}) - {sigmas} * {stddev}"
    exceeds_tolerance = f"{excess} > {_FLOAT_TOLERANCE} * (abs({value}) + abs({mean}))"
    deviation = f"{_modular_product(count, _residue(value))} - {total}"
    scatter = SquareSums(count, total, f"{stats_col}.squares").scatter()
    numerator, denominator = (
        part % _PRIME for part in (Fraction(str(sigmas)) ** 2).as_integer_ratio()
    )
    squared_deviation = _modular_product(
        deviation, deviation, f"{denominator} * ({count} - 1)"
    )
    is_not_tie = f"({squared_deviation} = {_modular_product(scatter, f'{numerator} * {count}')}) IS NOT TRUE"
    return F.expr(
        f"coalesce({stddev} > 0 AND {excess} > 0 AND ({exceeds_tolerance} OR {is_not_tie}), false)"
    )


def _fits_fixed_point(value: str) -> str:
    return f"abs({value}) < {_VALUE_LIMIT} AND rint({value} * {_FIXED_POINT_SCALE}) / {_FIXED_POINT_SCALE} = {value}"


def _to_fixed_point(value: str) -> str:
    return f"CASE WHEN {_fits_fixed_point(value)} THEN bigint(rint({value} * {_FIXED_POINT_SCALE})) END"


def _to_decimal(value: str) -> str:
    """Cast ``value`` to its printed decimal value, with headroom for a sum or a small factor."""
    return f"try_cast({value} AS DECIMAL(34, {_MAX_DECIMALS}))"


def _residue(value: str) -> str:
    """Return SQL for the integer ``value * 10**_MAX_DECIMALS``, modulo the prime."""
    scale_suffix = f"E-{_MAX_DECIMALS}BD"
    fixed_point_expr = _modular_product(
        _to_fixed_point(value), f"{10 ** (_MAX_DECIMALS - _FIXED_POINT_DECIMALS)}"
    )
    return f"coalesce({fixed_point_expr}, pmod({_to_decimal(value)}, {_PRIME}{scale_suffix}) div 1{scale_suffix})"


def _modular_product(*factors: str) -> str:
    """Return SQL for the product of up to three integers, modulo the prime."""
    return (
        f"({' * '.join(f'pmod({factor}, {_PRIME}L)' for factor in factors)} % {_PRIME})"
    )


def _rounded_quotient(dividend: str, divisor: str) -> str:
    """Return SQL converting ``dividend / divisor`` from fixed-point units to a rounded price.

    Truncating to whole units first is safe because it never crosses a rounding tie.
    """
    units = f"round({dividend} div {divisor}, {DECIMALS - _FIXED_POINT_DECIMALS})"
    return f"{units} div {_FIXED_POINT_SCALE // _ROUNDING_SCALE} / {_ROUNDING_SCALE}"
