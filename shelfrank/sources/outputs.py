"""Versioned outputs that are replaced atomically, on any Hadoop file system, without deleting anything.

Each write goes to a new subfolder (``v000001``, ``v000002``, ...) and is committed with a marker file.
Readers use the latest committed version, so a run that fails mid-write leaves the previous version current.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.files import list_names, touch

_COMMIT_MARKER_PREFIX = "_FINISHED-"


class OutputVersion(NamedTuple):
    """A committed version of an output. ``stamp`` identifies the inputs it was built from."""

    path: str
    stamp: str


@dataclass(frozen=True)
class Output:
    """A versioned table, model or combination of both that a later run can replace or reuse."""

    spark: SparkSession
    folder: str

    def current(self) -> OutputVersion | None:
        """Return the latest committed version, if any."""
        for version_number in reversed(self._numbers()):
            path = self._path(version_number)
            markers = list_names(self.spark, path, _COMMIT_MARKER_PREFIX)
            if markers:
                return OutputVersion(
                    path, markers[0].removeprefix(_COMMIT_MARKER_PREFIX)
                )
        return None

    def replace(self, write: Callable[[str], None], stamp: str = "") -> str:
        """Call ``write`` to create a new version, commit it, and return its path."""
        path = self._path(max(self._numbers(), default=0) + 1)
        write(path)
        touch(self.spark, f"{path}/{_COMMIT_MARKER_PREFIX}{stamp}")
        return path

    def reuse_or_replace(
        self, write: Callable[[str], None], stamp: str | None
    ) -> tuple[str, bool]:
        """Reuse the current version if ``stamp`` is set and matches, else write a new one. Return ``(path, reused)``."""
        current = self.current() if stamp else None
        if current and current.stamp == stamp:
            return current.path, True
        return self.replace(write, stamp or ""), False

    def replace_table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet version and read it back."""
        return self.spark.read.schema(df.schema).parquet(self.replace(df.write.parquet))

    def _path(self, version_number: int) -> str:
        return f"{self.folder}/v{version_number:06d}"

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in list_names(self.spark, self.folder, "v")
            if name[1:].isdigit()
        )
