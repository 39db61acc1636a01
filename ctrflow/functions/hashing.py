"""Bucket hashing of feature tokens.

The bucket of a token is the classic Java ``String.hashCode`` of the token
(over its UTF-16 code units), read as a signed 32-bit number and taken
non-negative modulo the bucket count -- the hash of the classic ``HashingTF``.

``string_hash`` calls the JVM's own ``String.hashCode`` through Spark's
``reflect`` (via the static ``java.util.Objects.hashCode``): one JVM call per
token, no Python.  ``string_hash_expr`` computes the same value with SQL
higher-order functions only; it is much slower (lambdas are interpreted per
code unit) and serves where reflection is unavailable and as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ctrflow.schema import NUM_BUCKETS

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _code_units(token: Column) -> Column:
    """UTF-16 code units of a string, as an array of BIGINT.

    The string is encoded as UTF-16BE and each two-byte unit is read from the
    hex text, so characters outside the BMP count as two surrogate units.
    """
    hx = F.hex(F.encode(token, "UTF-16BE"))
    n_units = F.length(hx) / 4
    return F.transform(
        F.sequence(F.lit(0), (n_units - 1).cast("int")),
        lambda i: F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("bigint"),
    )


def string_hash(token: Column) -> Column:
    """Java String.hashCode of a string as a signed 32-bit value."""
    return F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"),
                           F.coalesce(token, F.lit(""))).cast("int")


def string_hash_expr(token: Column) -> Column:
    """Java String.hashCode of a string as a signed 32-bit value (BIGINT), in SQL only."""
    unsigned = F.aggregate(
        F.when(F.length(token) > 0, _code_units(token)).otherwise(F.array().cast("array<bigint>")),
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + u, F.lit(_TWO_32)),
    )
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def bucket(token: Column, num_buckets: int = NUM_BUCKETS) -> Column:
    """Bucket of one token in [0, num_buckets)."""
    return F.pmod(string_hash(token), F.lit(num_buckets)).cast("int")


def buckets(tokens: Column, num_buckets: int = NUM_BUCKETS) -> Column:
    """Buckets of an array of tokens, same order."""
    return F.transform(tokens, lambda t: bucket(t, num_buckets))
