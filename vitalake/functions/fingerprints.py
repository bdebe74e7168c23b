"""Hash fingerprints for detecting duplicates among wide records without shuffling their content."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.sqltext import identifier

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def compute_fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return two independent 64-bit hashes of the exact column values, for use in `withColumns`.

    Among a trillion distinct records, the probability of any collision on both is about 1e-15.
    `xxhash64` skips nulls, so a null indicator for each value is hashed as well.
    """
    values = ", ".join(f"{name} IS NULL, {name}" for name in map(identifier, columns))
    return {
        column: F.expr(f"xxhash64({seed}, {values})")
        for seed, column in enumerate(FINGERPRINT_COLUMNS)
    }
