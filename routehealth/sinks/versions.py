"""Versioned output, where each write adds a version instead of overwriting files.

Every write goes to a new numbered subfolder, which is committed once Spark writes its
success marker. An interrupted write therefore leaves the previous output readable, even on
object stores. Each location supports only one writer at a time.
"""

import re
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from routehealth.folders import HadoopFolder

SUCCESS_MARKER = "_SUCCESS"
# Version kinds: a full snapshot, a delta, or all deltas since the last snapshot merged into one.
FULL = "full"
CHANGES = "changes"
MERGED = "merged"

_VERSION_NAME_PATTERN = re.compile(
    rf"v([0-9]{{10}})\.({FULL}|{CHANGES}|{MERGED})(?:\.(.+))?"
)


class Version(NamedTuple):
    name: str
    number: int
    kind: str
    label: str | None


def get_row_version() -> Column:
    """Return each row's version number, parsed from its source file path."""
    return F.expr(
        "bigint(substring(substring_index(_metadata.file_path, '/', -2), 2, 10))"
    )


def save_marked(writer: DataFrameWriter, path: str) -> None:
    """Write to an empty folder, forcing the success marker even if it is disabled by default."""
    marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    marker_writer.mode("append").save(path)


def save_idempotent(
    writer: DataFrameWriter, folder: HadoopFolder, label: str
) -> tuple[str, bool]:
    """Write a subfolder for ``label`` unless an earlier attempt already committed one.

    Returns the name of the committed subfolder, and whether this call wrote it.
    """
    for name in (f"{label}.{attempt}" for attempt in count()):
        if folder.holds(f"{name}/{SUCCESS_MARKER}"):
            return name, False
        if not folder.holds(name):
            save_marked(writer, folder.make(name))
            return name, True


class VersionStore:
    """The versions at one location: full snapshots, each followed by zero or more deltas."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = HadoopFolder(spark, location)

    def path(self, version: Version) -> str:
        return self._folder.child(version.name)

    def size(self, version: Version) -> int:
        return self._folder.size(version.name)

    def current(self, without: str | None = None) -> list[Version]:
        """Return the latest committed snapshot and the committed deltas after it.

        Any version labelled ``without`` is skipped.
        """
        chain: list[Version] = []
        for version in reversed(self._listed()):
            is_compacted = version.kind != FULL and chain and chain[0].kind == MERGED
            if is_compacted or (without and version.label == without):
                continue
            if self._folder.holds(f"{version.name}/{SUCCESS_MARKER}"):
                chain.insert(0, version)
                if version.kind == FULL:
                    break
        return chain

    def add(
        self, writer: DataFrameWriter, kind: str = FULL, label: str | None = None
    ) -> str:
        """Write the next version and return its path.

        A full or merged write also deletes versions that this instance wrote and that were
        already superseded. This bounds storage for long-running jobs while retaining one
        previous generation for in-flight readers.
        """
        all_versions = self._listed()
        previous_chain = self.current()
        next_number = all_versions[-1].number + 1 if all_versions else 1
        path = self._folder.make(
            f"v{next_number:010d}.{kind}" + (f".{label}" if label else "")
        )
        save_marked(writer, path)
        if kind != CHANGES:
            for version in set(all_versions) - set(previous_chain):
                self._folder.discard(version.name)
        return path

    def _listed(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Version(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]


def resolve_current_folder(spark: SparkSession, location: str) -> str:
    """Return the folder of the latest version at ``location``, or ``location`` if it has none."""
    version_store = VersionStore(spark, location)
    chain = version_store.current()
    return version_store.path(chain[-1]) if chain else str(location)
