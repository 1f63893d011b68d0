"""Universal hash functions of the Count-Min and Count Sketch, as column expressions.

The bucket of an integer x in a sketch row with coefficients (a, b), prime p and width
W is ``((a*x + b) mod p) mod W`` with a non-negative modulus. The item is reduced
modulo p first, so ``a * (x mod p) + b`` stays below 2^62 for any p < 2^31 and never
overflows 64-bit arithmetic. The sign of a Count Sketch row is +1 when the same
formula, on the row's sign coefficients, gives an even value, and -1 otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest prime allowed: products a * (x mod p) must fit in a signed 64-bit integer.
MAX_PRIME = 2**31 - 1


def residue(x: Column, p: int | Column) -> Column:
    """``x mod p`` in [0, p)."""
    return F.pmod(x, p if isinstance(p, Column) else F.lit(p))


def bucket_of_residue(r: Column, a: Column, b: Column, p: Column, w: Column) -> Column:
    """Bucket from the residue ``r = x mod p``; all arguments are bigint columns."""
    return F.pmod(a * r + b, p) % w


def bucket(x: Column, a: int, b: int, p: int, w: int) -> Column:
    """Bucket of item ``x`` for literal coefficients."""
    return bucket_of_residue(residue(x, p), F.lit(a), F.lit(b), F.lit(p), F.lit(w))


def sign_of_residue(r: Column, a: Column, b: Column, p: Column, w: Column) -> Column:
    """+1 if the hashed value is even, else -1, as bigint."""
    return F.when(bucket_of_residue(r, a, b, p, w) % 2 == 0, F.lit(1)).otherwise(F.lit(-1)).cast("bigint")
