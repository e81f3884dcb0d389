"""Numeric cleaning, parsing, aggregation and rounding, with results that do not depend on row order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.reuse import reusable

# Digits beyond this precision are floating-point noise and must not affect how ties are rounded.
_GUARD_DECIMALS = 10
# Marts store at most three decimal places, so scaling by 1000 makes every value an integer.
_MART_SCALE_FACTOR = 1000

_PLAIN_NUMBER_PATTERN = r"\A *[+-]?\d+(?:\.\d*)? *\z"
_ANY_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
# Matches input that a decimal cannot represent and that can be zeroed without changing the integer part: a number
# with a huge negative exponent or a zero mantissa, and each digit after the 19th significant one.
_EXCESS_DIGITS_PATTERN = r"\A.*[eE]-0*[1-9]\d{5}.*|\A *[+-]?[0.]++[eE].*|(\A *[+-]?[0.]*+(?:\d\.?){19}|\G(?!\A)\.?)\d"


@reusable
def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < math.inf, F.col(column))


@reusable
def lenient_integer(column: str, one_of_many: bool = False) -> Column:
    """Parse a numeric string as a bigint, truncating towards zero. Return null on invalid input or overflow.

    The regex checks run first because a failed cast costs an exception per value, and some columns contain only
    words such as 'start'. Numbers with an exponent or no integer part are parsed as decimal(38,19).

    Set `one_of_many` if a projection has more than a few of these expressions: whole-stage codegen would fuse
    them into one method above the JVM's 8,000-byte JIT limit. The rarely used decimal fallback then runs as a
    lambda, which makes Spark generate a separate method for each column.
    """
    text = F.col(column)
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")

    def cast_via_decimal(number: Column) -> Column:
        return (
            F.regexp_replace(number, _EXCESS_DIGITS_PATTERN, "$10")
            .try_cast("decimal(38,19)")
            .try_cast("bigint")
        )

    fallback = (
        F.transform(F.array(text), cast_via_decimal)[0]
        if one_of_many
        else cast_via_decimal(text)
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), integer_part).when(
        text.rlike(_ANY_NUMBER_PATTERN), fallback
    )


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round to `decimals` places, with ties away from zero."""
    return F.round(F.round(value, _GUARD_DECIMALS), decimals)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round to `decimals` places, with ties to even (banker's rounding)."""
    return F.bround(F.round(value, _GUARD_DECIMALS), decimals)


@reusable
def percent(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(F.col(numerator) * 100, denominator), F.lit(0.0))


@reusable
def _scaled_sum(column: str) -> Column:
    return F.sum(F.rint(F.col(column) * _MART_SCALE_FACTOR))


def exact_sum(column: str) -> Column:
    """Sum a rounded mart column without accumulating floating-point error."""
    return _scaled_sum(column) / _MART_SCALE_FACTOR


@reusable
def exact_mean(column: str) -> Column:
    """Average a rounded mart column without accumulating floating-point error.

    Values are scaled to integers, summed exactly and divided once. Equal means therefore produce identical
    doubles, which ranks and strict thresholds depend on.
    """
    return F.try_divide(_scaled_sum(column), F.count(column) * _MART_SCALE_FACTOR)


@reusable
def exact_mean_difference(left: str, right: str) -> Column:
    """Compute the mean of mart column `left` minus the mean of `right`, using a single division."""
    left_count = F.count(left).cast("double")
    right_count = F.count(right).cast("double")
    numerator = _scaled_sum(left) * right_count - _scaled_sum(right) * left_count
    return F.try_divide(numerator, left_count * right_count * _MART_SCALE_FACTOR)


@reusable
def rounded_mean(column: str, decimals: int) -> Column:
    """Compute `exact_mean` and round it, with ties away from zero."""
    return round_half_up(exact_mean(column), decimals)
