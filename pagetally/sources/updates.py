"""Crash-safe updates to partitioned tables, using the write-audit-publish pattern.

Spark's built-in overwrite deletes a partition before moving in its replacement, and append does
not record what was loaded. Jobs therefore stage writes in the table's hidden `_updates` directory:

    staged/<id>/        new partitions being written and validated
    ready/<name>.json   manifest marking staging as complete; the update can now only roll forward
    done/<name>.json    the same manifest, once all partitions are committed
    replaced/<id>/      previous versions of overwritten partitions

Table data is never deleted. Commits use only renames, so they require a file system with atomic
renames and a single writer per table. Readers get either a consistent version or an error.
"""

import json
import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from pagetally.sources.filesystem import FileSystem, escape_glob

_MANIFEST_SCHEMA = "name string, replaces boolean, folders array<string>, sources array<string>, alias string"

logger = logging.getLogger(__name__)


class UnfinishedUpdateError(RuntimeError):
    """The table has an incomplete commit. Retry, or recover the table if its writer has stopped."""


class UpdateLog:
    """Commit log for the table at `root`, which has `depth` levels of partition directories."""

    def __init__(self, spark: SparkSession, root: str, depth: int):
        self._spark = spark
        self._fs = FileSystem(spark, root)
        self._root = root
        self._home = f"{root}/_updates"
        self._depth = depth

    @contextmanager
    def stage(
        self,
        *,
        replaces: bool,
        name: str | None = None,
        sources: Iterable[str] = (),
        alias: str | None = None,
    ) -> Iterator[str]:
        """Yield a staging path for new partitions and commit them if the block succeeds.

        Matching table partitions are overwritten if `replaces` is true, and appended to otherwise.
        `name` and `sources` are recorded when the block exits, so jobs can track completed work.
        `alias` records a file name that was used in place of the sources' actual names.
        """
        self._require_finished()
        if name and self.is_done(name):
            raise FileExistsError(f"{self._root} already has an update named {name}")
        work_dir = self._fs.work_folder(f"{self._home}/staged")
        staging_path = self._staged_path(work_dir.name)
        try:
            yield staging_path
        except Exception:
            work_dir.discard()
            raise
        manifest = {
            "name": name or work_dir.name,
            "staging_id": work_dir.name,
            "replaces": replaces,
            "folders": self._fs.descendants(staging_path, self._depth),
            "sources": list(sources),
            "alias": alias,
        }
        self._fs.write_text(f"{work_dir.path}/note.json", json.dumps(manifest))
        self._fs.move(
            f"{work_dir.path}/note.json", self._note_path("ready", manifest["name"])
        )
        self._publish(manifest)
        work_dir.discard()

    def finish_interrupted(self) -> None:
        """Roll forward interrupted commits. Writers call this before reading the table."""
        for file_name in self._fs.names(f"{self._home}/ready"):
            self._publish(
                json.loads(self._fs.read_text(f"{self._home}/ready/{file_name}"))
            )
        for orphaned_dir in self.leftovers():
            logger.warning(
                "a stopped job left %s, which the table does not need", orphaned_dir
            )

    def leftovers(self) -> list[str]:
        """List staging directories. If no update is in progress, all of them are orphaned."""
        return [
            f"{self._home}/staged/{name}"
            for name in self._fs.names(f"{self._home}/staged")
        ]

    @contextmanager
    def one_version(self) -> Iterator[None]:
        """Raise unless all files listed within the block belong to the same table version.

        Spark lists files when a read is defined, and fails at execution if any were replaced.
        """
        version = self._fs.modified_ms(f"{self._home}/done")
        self._require_finished()
        yield
        self._require_finished()
        if self._fs.modified_ms(f"{self._home}/done") != version:
            raise UnfinishedUpdateError(
                f"{self._root} was updated while it was being listed"
            )

    def has_unfinished(self) -> bool:
        """Return whether a commit is in progress or was interrupted."""
        return bool(self._fs.names(f"{self._home}/ready"))

    def is_done(self, name: str) -> bool:
        """Return whether the named update has been fully committed."""
        return self._fs.exists(self._note_path("done", name))

    def history(self) -> DataFrame:
        """Return one row per committed update, with the `folders` it changed and its `sources`."""
        done_dir = f"{self._home}/done"
        paths = [escape_glob(done_dir)] if self._fs.exists(done_dir) else []
        return self._spark.read.schema(_MANIFEST_SCHEMA).json(paths, mode="FAILFAST")

    def sources(self) -> DataFrame:
        """Return every `source` recorded by a committed update."""
        return self.history().select(explode("sources").alias("source"))

    def _require_finished(self) -> None:
        if self.has_unfinished():
            raise UnfinishedUpdateError(
                f"an unfinished update of {self._root} must come first"
            )

    def _publish(self, manifest: dict) -> None:
        """Move staged partitions into the table, skipping any moved by an earlier attempt."""
        fs = self._fs
        for partition in manifest["folders"]:
            staging_path = f"{self._staged_path(manifest['staging_id'])}/{partition}"
            target_path = f"{self._root}/{partition}"
            if not fs.exists(staging_path):
                continue
            if not fs.exists(target_path):
                fs.move(staging_path, target_path)
            elif manifest["replaces"]:
                fs.move(
                    target_path,
                    f"{self._home}/replaced/{manifest['staging_id']}/{partition}",
                )
                fs.move(staging_path, target_path)
            else:
                for file_name in fs.names(staging_path):
                    fs.move(f"{staging_path}/{file_name}", f"{target_path}/{file_name}")
        fs.move(
            self._note_path("ready", manifest["name"]),
            self._note_path("done", manifest["name"]),
        )

    def _staged_path(self, staging_id: str) -> str:
        return f"{self._home}/staged/{staging_id}/table"

    def _note_path(self, state: str, name: str) -> str:
        return f"{self._home}/{state}/{name}.json"
