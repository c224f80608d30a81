"""Atomic publishing: write to a new folder, then commit a manifest that points to it.

Manifests are numbered JSON files in ``_versions``, and the highest version is current. A failed or
aborted write commits no manifest, so its files are never visible to readers.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from labscreen.errors import ConcurrentWriteError
from labscreen.sources import files
from labscreen.sources.scratch import ManagedFolder


class VersionStore:
    """Tracks the published versions of a table or export. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = files.qualify_path(spark, root)
        self._notes = f"{self.root}/_versions"
        self._newest = 0

    def current(self) -> dict:
        """Return the latest manifest, or an empty dict if nothing has been published."""
        # Versions are contiguous, so exponential search finds the latest without a folder listing.
        step = 1
        while files.exists(self._spark, self._note(self._newest + step)):
            self._newest, step = self._newest + step, 2 * step
        while step := step // 2:
            if files.exists(self._spark, self._note(self._newest + step)):
                self._newest += step
        if not self._newest:
            return {}
        return json.loads(files.read_bytes(self._spark, self._note(self._newest)))

    @contextmanager
    def new_folder(self, prefix: str) -> Iterator[ManagedFolder]:
        """Yield a new output folder, deleting it if the write fails."""
        folder = ManagedFolder(self._spark, self.root, prefix)
        try:
            yield folder
        except Exception:
            folder.discard()
            raise

    def publish(self, manifest: dict, after: dict) -> None:
        """Commit ``manifest`` as the next version, provided that ``after`` is still current."""
        version = after.get("version", 0) + 1
        tmp_path = f"{self._notes}/{uuid.uuid4().hex}.draft"
        files.create_file(
            self._spark, tmp_path, json.dumps({**manifest, "version": version}).encode()
        )
        try:
            files.move(self._spark, tmp_path, self._note(version))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another writer"
            ) from error

    def _note(self, version: int) -> str:
        return f"{self._notes}/{version:010d}.json"
