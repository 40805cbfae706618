"""Deterministic pseudorandom values derived by hashing a seed, a salt and key columns.

Unlike `rand`, the results do not depend on row order, partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    get,
    lit,
    md5,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform sample in [0, 1). Samples for different salts or keys are independent."""
    hash_value = xxhash64(lit(f"{seed}/{salt}"), *key_cols)
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


def between(low: int, high: int, sample: Column) -> Column:
    """Map a uniform sample to an integer from `low` to `high`, inclusive."""
    return floor(sample * (high - low + 1)) + low


def random_choice(choices: Sequence, sample: Column) -> Column:
    """Map a uniform sample to one of the choices."""
    return get(lit(list(choices)), between(0, len(choices) - 1, sample).cast("int"))


def uuid(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Generate a deterministic ID in the 8-4-4-4-12 UUID format."""
    digest = md5(concat_ws("/", lit(f"{seed}/{salt}"), *key_cols))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
