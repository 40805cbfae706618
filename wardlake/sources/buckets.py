"""Versioned, bucketed Parquet storage for tables that are overwritten or upserted.

    versions/<number>/_bucket=<bucket>/part-*.parquet

Rows are hash-partitioned into buckets by key. Each version stores only the buckets it rewrote, plus
a manifest that maps the remaining buckets to the earlier versions containing them.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from wardlake.sources.storage import Location

BUCKET_COLUMN = "_bucket"
MIN_BUCKETS = 4
ROWS_PER_BUCKET = 2_000_000

_VERSION_FILE = "_version.json"


@dataclass(frozen=True)
class Version:
    """A table snapshot. `rows` is an upper bound on the row count; `holders` maps bucket IDs to version numbers."""

    number: int = 0
    label: str | None = None
    buckets: int = MIN_BUCKETS
    rows: int = 0
    holders: Mapping[int, int] = field(default_factory=dict)

    def bucket_of(self, keys: Sequence[str]) -> Column:
        return pmod(xxhash64(*keys), lit(self.buckets)).cast("int").alias(BUCKET_COLUMN)

    def folders(self, buckets: Collection[int] | None = None) -> dict[int, str]:
        """Map `buckets` (default: all) to paths relative to the versions directory. Empty buckets are omitted."""
        selected_buckets = (
            self.holders.keys() if buckets is None else self.holders.keys() & buckets
        )
        return {
            bucket: f"{self.holders[bucket]}/{BUCKET_COLUMN}={bucket}"
            for bucket in sorted(selected_buckets)
        }

    def successor(
        self,
        label: str | None,
        incoming_counts: Mapping[int, int],
        count_rows: Callable[[], int],
    ) -> "Version":
        """Build the next version from incoming row counts per bucket, carrying over only unchanged buckets.

        If the table would exceed its bucket capacity, all buckets are split. Existing rows are counted only
        when the estimated row count exceeds that capacity.
        """
        num_rows = self.rows + sum(incoming_counts.values())
        num_buckets = self.buckets
        if num_rows > num_buckets * ROWS_PER_BUCKET:
            num_rows = count_rows() + sum(incoming_counts.values())
        while num_rows > num_buckets * ROWS_PER_BUCKET:
            num_buckets *= 2
        unchanged_buckets = {
            bucket: version
            for bucket, version in self.holders.items()
            if bucket not in incoming_counts
        }
        return Version(
            self.number + 1,
            label,
            num_buckets,
            num_rows,
            unchanged_buckets if num_buckets == self.buckets else {},
        )

    def save(self, version_dir: Location) -> None:
        (version_dir / _VERSION_FILE).write_bytes(json.dumps(asdict(self)).encode())


def list_written_buckets(version_dir: Location) -> list[int]:
    return [
        int(name.removeprefix(f"{BUCKET_COLUMN}="))
        for name in version_dir.names()
        if name.startswith(f"{BUCKET_COLUMN}=")
    ]


def find_latest_version(versions_dir: Location, known: Version) -> Version:
    """Find the latest version by exponential search. Versions are consecutive, so no directory listing is needed."""
    version_number, step = known.number, 1
    while step:
        if (versions_dir / str(version_number + step)).exists():
            version_number = version_number + step
            step = step * 2
        else:
            step //= 2
    if version_number == known.number:
        return known
    manifest = json.loads(
        (versions_dir / f"{version_number}/{_VERSION_FILE}").read_text()
    )
    return Version(
        **manifest
        | {
            "holders": {
                int(bucket): version for bucket, version in manifest["holders"].items()
            }
        }
    )
