"""Warehouse commit log: one numbered JSON manifest per commit, listing every table's folders."""

import hashlib
import json
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import lru_cache

from pyspark.sql import SparkSession

from tallyhouse.schema import Table
from tallyhouse.sources import files

CACHED_VERSIONS = 8


@dataclass(frozen=True)
class Version:
    """The state of a warehouse after a commit.

    ``folders`` and ``columns`` hold each table's data folders and schema, and ``written`` lists the
    folders added by this commit. ``inputs`` records the source folders each derived table was
    computed from. ``views`` holds each view's SQL and dependencies. ``deployment`` is the number of
    the latest fresh deployment. ``label`` and ``notes`` are commit metadata set by the writer.
    """

    number: int = 0
    deployment: int = 0
    label: str = ""
    folders: dict[str, list[str]] = field(default_factory=dict)
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    inputs: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    views: dict[str, dict] = field(default_factory=dict)
    written: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def tables(self) -> list[Table]:
        return [
            Table.plain(name, **column_types)
            for name, column_types in self.columns.items()
        ]


def is_linked(folder: str) -> bool:
    """Return whether a folder is external to the warehouse, as indicated by a URI scheme."""
    return ":" in folder


class VersionLog:
    """The commit log at a warehouse location. An empty log is at version 0."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.version = lru_cache(CACHED_VERSIONS)(self._read)
        manifest_names = files.list_names(spark, f"{self.location}/versions")
        self._latest = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    def current(self) -> Version:
        number = self._latest
        while files.exists(self.spark, self._path(number + 1)):
            number += 1
        self._latest = number
        return self.version(number)

    def before(self, version: Version) -> Version:
        return self.version(version.number - 1)

    def labelled(self, label: str) -> Iterator[Version]:
        """Yield the versions with this label in the current deployment, newest first.

        Only versions with a matching marker file are read. Markers left by unpublished commits
        are skipped.
        """
        current = self.current()
        markers = files.list_names(self.spark, self._markers(current.deployment, label))
        for number in map(int, reversed(markers)):
            if number <= current.number and self.version(number).label == label:
                yield self.version(number)

    def find(self, label: str) -> Version | None:
        """Return the latest version with this label, if any. Loads use this to stay idempotent."""
        return next(self.labelled(label), None)

    def paths(self, folders: Sequence[str]) -> list[str]:
        return [
            folder if is_linked(folder) else f"{self.location}/{folder}"
            for folder in folders
        ]

    def record(self, version: Version) -> None:
        """Publish ``version`` as current. Raises ``FileExistsError`` if its number already exists."""
        marker_dir = self._markers(version.deployment, version.label)
        with suppress(FileExistsError):
            files.write_text_atomically(
                self.spark, f"{marker_dir}/{version.number:08d}", version.label
            )
        manifest_json = json.dumps(asdict(version), indent=1)
        files.write_text_atomically(
            self.spark, self._path(version.number), manifest_json
        )

    def _read(self, number: int) -> Version:
        if not number:
            return Version()
        return Version(**json.loads(files.read_text(self.spark, self._path(number))))

    def _path(self, number: int) -> str:
        return f"{self.location}/versions/{number:08d}.json"

    def _markers(self, deployment: int, label: str) -> str:
        return f"{self.location}/labels/{deployment}-{hashlib.sha256(label.encode()).hexdigest()}"
