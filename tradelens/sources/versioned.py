"""A keyed Parquet table with atomic updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.sources import filesystem
from tradelens.sources.parquet import (
    list_committed_versions,
    next_version,
    overwrite_parquet,
)

_FULL, _SINCE = "full", "since-"


def _parse_version(dir_name: str) -> str:
    return dir_name.partition("-")[0]


def _parse_start_version(dir_name: str) -> str:
    """Return the earliest version that a delta covers, or an empty string for a full snapshot."""
    return dir_name.partition(_SINCE)[2]


class VersionedTable:
    """A single-writer, merge-on-read table with one row per key.

    Every write creates a new version directory and readers only see committed versions, so a failure at any point
    leaves the previous state readable. A directory holds either a full snapshot or a delta of the rows changed since
    some version. When there are more than `max_pending` deltas, the newest ones are compacted, along with older
    directories no larger than their combined size. Small updates therefore never rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        max_pending: int = 16,
    ):
        self.spark = spark
        self.location = location
        self.key = list(key)
        self.max_pending = max_pending
        self._schema: StructType | None = None
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        return bool(self._current())

    def read(self) -> DataFrame:
        """Read the current state of the table. The result stays valid until two more compactions have run."""
        active_dirs = self._current()
        if not active_dirs:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        return self._merged(*active_dirs)

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table with `df`, which may be derived from the table itself."""
        self._discard_own_superseded()
        self._write(df, _FULL)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key, idempotently. `df` must have at most one row per key."""
        self._write(df, None if self.exists() else _FULL)
        if len(active_dirs := self._current()) > self.max_pending + 1:
            self._discard_own_superseded()
            self._compact(active_dirs)

    def superseded(self) -> list[str]:
        """Return the paths of the version directories that the current state no longer needs.

        This instance deletes only those it wrote. Directories from earlier runs are left for a retention job.
        """
        active = self._current()
        names = filesystem.list_names(self.spark, self.location)
        return [
            f"{self.location}/{name}"
            for name in names
            if active and name < active[-1] and name not in active
        ]

    def _discard_own_superseded(self) -> None:
        for version_dir in self._own_folders.intersection(self.superseded()):
            fs, path = filesystem.resolve(self.spark, version_dir)
            fs.delete(path, True)
            self._own_folders.remove(version_dir)

    def _compact(self, active_dirs: list[str]) -> None:
        sizes = [
            filesystem.size_bytes(self.spark, f"{self.location}/{name}")
            for name in active_dirs
        ]
        start = len(active_dirs) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._write(
            self._merged(*active_dirs[start:]), active_dirs[start].partition("-")[2]
        )

    def _merged(self, base_dir: str, *delta_dirs: str) -> DataFrame:
        if not delta_dirs:
            return self._scan(base_dir)
        changes = self._scan(*delta_dirs)
        unchanged = self._scan(base_dir).join(
            changes.select(*self.key), self.key, "left_anti"
        )
        if len(delta_dirs) > 1:
            relative_path = F.substring_index("_metadata.file_path", "/", -2)
            newest_first = Window.partitionBy(*self.key).orderBy(
                F.substring_index(relative_path, "-", 1).desc()
            )
            changes = (
                changes.withColumn("_age", F.row_number().over(newest_first))
                .where("_age = 1")
                .drop("_age")
            )
        return changes.unionByName(unchanged)

    def _current(self) -> list[str]:
        """List the latest committed snapshot, followed by the committed deltas that no later version covers."""
        active_dirs: list[str] = []
        for name in reversed(list_committed_versions(self.spark, self.location)):
            if not active_dirs or _parse_version(name) < _parse_start_version(
                active_dirs[0]
            ):
                active_dirs.insert(0, name)
        return active_dirs

    def _write(self, df: DataFrame, suffix: str | None) -> None:
        version = next_version(self.spark, self.location)
        version_dir = f"{self.location}/{version}-{suffix or _SINCE + version}"
        self._schema = overwrite_parquet(df, version_dir).schema
        self._own_folders.add(version_dir)

    def _scan(self, *dir_names: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*[f"{self.location}/{name}" for name in dir_names])
