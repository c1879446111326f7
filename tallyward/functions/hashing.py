"""Keys and pseudorandom numbers hashed from row content, so task retries are deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 1) / float(2**53)


def fingerprint(*exprs: str) -> Column:
    """Return a 16-byte hash of the values of the given SQL expressions.

    A 64-bit hash risks collisions across billions of rows. Spark's hash skips nulls, so a null flag
    per value distinguishes (1, null) from (null, 1).
    """
    hash_args = ", ".join(f"isnull({expr}), {expr}" for expr in exprs)
    hex_hashes = [
        f"lpad(hex(xxhash64({seed}, {hash_args})), 16, '0')" for seed in (1, 2)
    ]
    return F.expr(f"unhex({' || '.join(hex_hashes)})")
