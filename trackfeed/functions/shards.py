"""Map partition keys to the shards of a record stream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shard_of(key: Column | str, shards: int) -> Column:
    """Return the shard index for the key's MD5 hash, assuming an evenly split 128-bit hash range.

    Computes ``digest * shards >> 128``. The product does not fit in any SQL type, so the digest is
    multiplied 32 bits at a time and only the carry is kept.
    """
    if not 0 < shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit number, not {shards}"
        )
    digest = F.md5(key)
    carry = F.lit(0)
    for start in (25, 17, 9, 1):
        word = F.conv(F.substring(digest, start, 8), 16, 10).cast("long")
        carry = F.shiftright(word * shards + carry, 32)
    return carry.cast("int")
