"""128-bit digests of rows and of sets of rows.

A digest is a ``struct<hi, lo>`` of two independent 64-bit hashes. A set's digest is the XOR of its
members' digests: it is fixed-width, order-independent and supports map-side aggregation, so sets of any
size can be compared without collecting them. The probability of any collision among 10^12 distinct values
is about 10^-15. The hashes are not cryptographic and are not collision-resistant against adversarial input.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import bit_xor, col, expr, isnull, lit, struct, xxhash64

_FRACTION_BASE = 2**20
_FRACTION_DIGITS = 5


def digest(*values: Column | str) -> Column:
    """Compute the digest of a row of values. Spark's hash skips nulls, so use ``nullable_digest`` for nullable columns."""
    return _digest_struct(xxhash64(*values), xxhash64(lit(1), *values))


def nullable_digest(*values: Column | str) -> Column:
    """Compute a null-safe row digest that treats null as a distinct value."""
    return digest(
        *(hash_input for value in values for hash_input in (isnull(value), value))
    )


def empty_digest() -> Column:
    """Return the digest of the empty set."""
    return expr("named_struct('hi', 0L, 'lo', 0L)")


def set_digest(member: Column | str, over: WindowSpec | None = None) -> Column:
    """Aggregate the digests of *distinct* members into the digest of their set."""
    xor_aggs = [bit_xor(_to_column(member)[field]) for field in ("hi", "lo")]
    return _digest_struct(
        *(agg if over is None else agg.over(over) for agg in xor_aggs)
    )


def xor_digests(left: Column | str, right: Column | str) -> Column:
    """XOR two set digests, which adds ``right`` to ``left`` if they are disjoint or removes it if it is a subset."""
    return _digest_struct(
        *(
            _to_column(left)[field].bitwiseXOR(_to_column(right)[field])
            for field in ("hi", "lo")
        )
    )


def fraction_digits(numerator: str, denominator: str) -> list[Column]:
    """Encode a fraction in [0, 1] as integer columns for exact equality comparison.

    The columns hold the first 100 fractional bits. Distinct fractions with denominators below 2^43 differ
    within 86 bits, whereas a double only distinguishes them for denominators below 2^26.
    """
    digits, remainder = [], numerator
    for _ in range(_FRACTION_DIGITS):
        digits.append(expr(f"{remainder} * {_FRACTION_BASE} DIV {denominator}"))
        remainder = f"({remainder} * {_FRACTION_BASE} % {denominator})"
    return digits


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _digest_struct(hi: Column, lo: Column) -> Column:
    return struct(hi.alias("hi"), lo.alias("lo"))
