"""A staged commit protocol for atomic writes across one or more tables.

New data is first written to a *stage*, a staging folder for each target that readers ignore. Creating one empty marker
file then *commits* the change: either `ready` in the stage itself, or a commit record shared by several stages. After
the commit, readers use the staged data until it has been copied to the target. If the copy is interrupted, the next
writer finishes it. After a crash at any point, readers therefore see either all of a change or none of it.

The protocol does not rely on directory renames, which are not atomic on object stores.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from pagetide.sources import files

_AWAITS, _READY, _DONE = "awaits", "ready", "done"


@dataclass(frozen=True)
class Stage:
    """Data fully staged at `path` by this run, and the callback that copies it to the target."""

    spark: SparkSession
    path: str
    copy_into_place: Callable[[], None]

    def complete(self) -> None:
        """Commit the stage if needed, apply it to the target, and delete it."""
        files.touch(self.spark, f"{self.path}/{_READY}")
        self.copy_into_place()
        # Delete the commit markers first, so a partially deleted stage is never treated as committed.
        for path in (f"{self.path}/{_AWAITS}", f"{self.path}/{_READY}", self.path):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)


def new_stage_path(target_path: str) -> str:
    """Return a unique staging path for the folder `target_path`."""
    return f"{target_path}/_rewrites/{uuid4().hex}"


def commit_stages(
    spark: SparkSession, stages: Collection[Stage], commit_path: str
) -> None:
    """Atomically commit all `stages` by creating a commit record at `commit_path`, which must never be reused."""
    for stage in stages:
        files.write_line(
            spark, f"{stage.path}/{_AWAITS}", files.qualify_path(spark, commit_path)
        )
    files.touch(spark, commit_path)


def list_committed_stages(spark: SparkSession, target_path: str) -> list[str]:
    """List the committed stages of `target_path` that may not be fully applied yet. There is at most one."""

    def is_pending_apply(stage_path: str) -> bool:
        names = files.list_names(spark, stage_path)
        if _DONE in names or _READY in names:
            return _DONE not in names
        commit_path = _AWAITS in names and files.read_line(
            spark, f"{stage_path}/{_AWAITS}"
        )
        return bool(commit_path) and files.exists(spark, commit_path)

    staging_dir = f"{target_path}/_rewrites"
    return list(
        filter(
            is_pending_apply,
            (f"{staging_dir}/{name}" for name in files.list_names(spark, staging_dir)),
        )
    )


def recover_stages(
    spark: SparkSession, target_path: str, apply_stage: Callable[[str], None]
) -> None:
    """Apply any stage committed by an interrupted job, mark it `done`, and leave it for its owner to delete."""
    for stage_path in list_committed_stages(spark, target_path):
        apply_stage(stage_path)
        files.touch(spark, f"{stage_path}/{_DONE}")
