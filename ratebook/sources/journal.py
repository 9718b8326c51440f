"""The commit protocol for all writes: write new folders first, then list them in a small manifest.

Nothing is overwritten or deleted. An interrupted job leaves orphaned folders that no manifest
references, so readers never see them.
"""

import json
from uuid import uuid4

from pyspark.sql import SparkSession

from ratebook.toolkit import files


class ConcurrentCommitError(RuntimeError):
    """Another job committed after this one had read its input."""


class Journal:
    """A log of numbered JSON manifests under `root/_commits`. The latest holds the current state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.number = self._last_number()
        self.state = {}
        if self.number:
            self.state = json.loads(files.read_text(spark, self._file(self.number)))

    def new_folder(self, name: str) -> str:
        """Return a unique folder path, relative to the root.

        Spark reads the last path segment as the partition column `write_id`, so one scan can cover
        the partitions of many writes.
        """
        return f"{name}/write_id={self.number + 1}-{uuid4().hex}"

    def path(self, folder: str) -> str:
        """Resolve `folder` against the root, unless it is already fully qualified."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def commit(self, state: dict) -> None:
        try:
            files.create_text(
                self.spark, self._file(self.number + 1), json.dumps(state, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} has changed; run the job again."
            ) from error
        self.number += 1
        self.state = state

    def _last_number(self) -> int:
        names = files.list_names(self.spark, f"{self.root}/_commits")
        commit_numbers = (
            name.removesuffix(".json") for name in names if name.endswith(".json")
        )
        return max(map(int, commit_numbers), default=0)

    def _file(self, commit_number: int) -> str:
        return f"{self.root}/_commits/{commit_number:010d}.json"
