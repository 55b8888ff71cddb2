"""ANSI-safe arithmetic, exact monetary aggregates and the Box-Cox transform."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def snap_to_zero(value: Column, tolerance: float = 1e-6) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, so sums do not depend on row order."""
    return F.rint(amount * 100).cast("bigint")


def money_sum(amount: Column) -> Column:
    """Aggregate monetary amounts exactly by summing them as integer cents."""
    return F.sum(to_cents(amount)) / 100


def rounded_mean(column: str, decimals: int = 2) -> Column:
    """Aggregate a column to its decimal mean, rounded half to even.

    Ties are detected from the integer division remainder, which avoids intermediate rounding.
    """
    scale = 10**decimals
    total = f"sum(CAST(`{column}` AS DECIMAL(30, 12)) * {scale})"
    count = f"nullif(count(`{column}`), 0)"
    remainder = f"pmod({total}, {count})"
    quotient = f"(({total} - {remainder}) DIV {count})"
    round_up = f"2 * {remainder} > {count} OR (2 * {remainder} = {count} AND pmod({quotient}, 2) = 1)"
    return F.expr(f"({quotient} + IF({round_up}, 1, 0)) / {scale}")


def sample_std(column: str) -> Column:
    """Aggregate to the sample standard deviation: exactly 0 for identical values, null for fewer than two."""
    quoted = f"`{column}`"
    return F.expr(
        f"IF(count({quoted}) > 1 AND min({quoted}) = max({quoted}), 0D, stddev_samp({quoted}))"
    )


def boxcox(value: Column, power: Column) -> Column:
    """Apply the Box-Cox transform to a positive value."""
    return F.when(power == 0, F.log(value)).otherwise(
        F.expm1(power * F.log(value)) / power
    )


def inverse_boxcox(value: Column, power: Column) -> Column:
    """Invert :func:`boxcox`, returning null if there is no finite positive inverse."""
    inverse = F.exp(F.when(power == 0, value).otherwise(F.log1p(power * value) / power))
    return F.when(inverse < float("inf"), inverse)


def two_sided_t_pvalue(statistic: Column, dof: Column) -> Column:
    """Compute the two-sided p-value of a t statistic with integer degrees of freedom ``dof``.

    Uses the finite cosine series of Abramowitz and Stegun (1964), formulas 26.7.3 and 26.7.4.
    """
    angle = F.atan(F.try_divide(F.abs(statistic), F.sqrt(dof)))
    cosine, parity = F.cos(angle), dof % 2
    powers = F.filter(
        F.sequence(dof, F.lit(0), F.lit(-2)), lambda power: power.between(2, dof - 2)
    )
    series = F.aggregate(
        powers,
        F.lit(1.0),
        lambda acc, power: 1 + acc * cosine * cosine * (power - 1) / power,
    )
    central_prob = (
        F.when(dof == 1, angle * 2 / F.pi())
        .when(parity == 1, (angle + F.sin(angle) * cosine * series) * 2 / F.pi())
        .otherwise(F.sin(angle) * series)
    )
    return F.when(central_prob > 1, 0.0).otherwise(1 - central_prob)
