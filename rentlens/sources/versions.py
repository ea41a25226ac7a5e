"""Tables replaced by adding versions, never by deleting files.

A versioned table is a folder of version folders, each a complete Parquet
dataset named ``v-<label>-<unique>``. Writers add a version; readers take
the latest complete one (the greatest label among folders holding
``_SUCCESS``). Replacing a result table therefore never deletes anything, a
reader never sees a half-written version, and writing a label that already
has a complete version (a replayed stream batch) reuses it. Old versions
stay until an operator's retention policy removes them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from rentlens.sources.fs import child_paths, path_exists


def run_label() -> str:
    """A label that sorts after every earlier run's: UTC time to the millisecond."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")[:-3]


class VersionedTable:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _named(self) -> list[tuple[int, str, str]]:
        """(number, label, path) of every version, complete or not, in the order they were added."""
        out = []
        for p in child_paths(self.spark, self.base):
            name = p.rstrip("/").rsplit("/", 1)[-1]
            if name.startswith("v-"):
                number, label = name[2:].rsplit("-", 1)[0].split("-", 1)
                out.append((int(number), label, p))
        return sorted(out)

    def _complete(self, path: str) -> bool:
        return path_exists(self.spark, path + "/_SUCCESS")

    def versions(self) -> list[tuple[str, str]]:
        """(label, path) of every complete version, in the order they were added."""
        return [(label, p) for _, label, p in self._named() if self._complete(p)]

    def version_path(self, label: str) -> str | None:
        """A complete version written under ``label``, if any."""
        return next((p for _, known, p in self._named() if known == label and self._complete(p)), None)

    def since(self, prefix: str) -> list[str]:
        """Paths of the newest complete version whose label starts with ``prefix`` and of those added after it.

        All complete versions if there is none. Looks at no version before it.
        """
        found = []
        for _, label, path in reversed(self._named()):
            if self._complete(path):
                found.append(path)
                if label.startswith(prefix):
                    break
        return found

    def write(self, df: DataFrame, label: str, *partition_by: str) -> str:
        """Add ``df`` as version ``label`` unless one is complete already; returns its path."""
        named = self._named()
        for _, known, path in named:
            if known == label and self._complete(path):
                return path
        number = named[-1][0] + 1 if named else 0
        path = f"{self.base}/v-{number:09d}-{label}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def latest_path(self) -> str | None:
        return next((p for _, _, p in reversed(self._named()) if self._complete(p)), None)

    def read_latest(self) -> DataFrame:
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no complete version below {self.base}")
        return self.spark.read.parquet(path)

    def read_all(self) -> DataFrame | None:
        """Every complete version, one per label, unioned (None when there is none)."""
        seen, paths = set(), []
        for lab, path in self.versions():
            if lab not in seen:
                seen.add(lab)
                paths.append(path)
        return self.spark.read.parquet(*paths) if paths else None
