"""Row fingerprints for duplicate detection."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Collection[str]) -> dict[str, Column]:
    """Return a null-safe 128-bit hash of ``columns`` as two 64-bit columns.

    Comparing wide rows by this 16-byte hash shuffles far less data. The probability of any
    collision among a trillion distinct rows is about 1 in 10^15.
    """
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return {name: F.xxhash64(F.lit(name), *hash_inputs) for name in FINGERPRINT_COLUMNS}
