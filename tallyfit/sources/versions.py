"""Versioned outputs with atomic commits.

An output folder holds numbered versions: ``v000000``, ``v000001`` and so on. A version is committed
once its marker file exists, and the latest committed version is the current output. Publishing
needs no renames or deletes, so it is safe on object stores and an interrupted job cannot corrupt
the output. Each output folder must have only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from posixpath import join
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyfit.sources.files import Files, OwnFolder

_COMMIT_MARKER = "_FINISHED"
_INPUTS_FILE = "inputs.json"
_VERSION_PATTERN = re.compile(r"v(\d+)(-retry\d+)?")


class Version(NamedTuple):
    number: int
    path: str


class VersionedFolder:
    """Manage the numbered versions of one output."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.files = Files(spark, root)
        self._written: dict[int, OwnFolder] = {}

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping incomplete attempts."""
        matches = filter(
            None, map(_VERSION_PATTERN.fullmatch, self.files.names(self.root))
        )
        attempts = [
            Version(int(match[1]), join(self.root, match[0])) for match in matches
        ]
        for attempt in sorted(attempts, reverse=True):
            if self.files.exists(join(attempt.path, _COMMIT_MARKER)):
                yield attempt

    def current(self) -> Version | None:
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        current = self.current()
        return current.number + 1 if current else 0

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block succeeds."""
        version = self.next_number() if version is None else version
        base_path = join(self.root, f"v{version:06d}")
        candidates = (
            f"{base_path}-retry{retry}" if retry else base_path for retry in count()
        )
        folder = self.files.create_folder(
            next(p for p in candidates if not self.files.exists(p))
        )
        yield folder.path
        self.files.touch(join(folder.path, _COMMIT_MARKER))
        self._written[version] = folder

    def discard_except(self, retained_versions: set[int]) -> None:
        """Delete unretained versions written by this instance. Those of earlier runs are kept."""
        for version in self._written.keys() - retained_versions:
            self._written.pop(version).remove()


@contextmanager
def new_output(
    spark: SparkSession, output: str, replace: bool = False
) -> Iterator[str]:
    """Yield the folder for a job's result. Fail if ``output`` exists, unless ``replace`` is set."""
    versions = VersionedFolder(spark, output)
    if not replace and versions.files.exists(output):
        raise FileExistsError(
            f"{output} already exists; ask to replace it or name a new folder"
        )
    with versions.publish() as folder:
        yield folder


def resumable_folder(
    spark: SparkSession, root: str, manifest: str, replace: bool = False
) -> str:
    """Get or create a resumable working folder for the inputs described by ``manifest``.

    Fail if the existing folder was created for other inputs. With ``replace``, start a new version.
    """
    versions = VersionedFolder(spark, root)
    current = versions.current()
    if current is None or replace:
        with versions.publish() as folder:
            versions.files.write_text(join(folder, _INPUTS_FILE), manifest)
        return folder
    if versions.files.read_text(join(current.path, _INPUTS_FILE)) != manifest:
        raise FileExistsError(
            f"{root} holds work on other input; replace it or name a new folder"
        )
    return current.path


def latest_output_folder(spark: SparkSession, output: str) -> str:
    """Return the folder of a job's latest committed result."""
    current = VersionedFolder(spark, output).current()
    if current is None:
        raise FileNotFoundError(f"{output} holds no finished result")
    return current.path
