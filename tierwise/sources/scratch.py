"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tierwise.session import with_shuffle_tasks
from tierwise.sources.folders import Folder

_scoped_folders: ContextVar[list | None] = ContextVar("scratch_folders", default=None)


class ScratchFolder(Folder):
    """A uniquely named temporary directory.

    It is deleted when the enclosing ``scratch_scope`` ends, or otherwise when Spark exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_scratch_root(spark)}/tierwise-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
        if (tracked_folders := _scoped_folders.get()) is not None:
            tracked_folders.append(self)

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory within this directory in a single rename operation."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in the block, so long jobs do not accumulate them."""
    tracked_folders: list[ScratchFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(
    df: DataFrame, session: SparkSession | None = None, tasks: int | None = None
) -> DataFrame:
    """Compute ``df`` once, write it to scratch space as Parquet and read it back.

    Besides truncating the lineage, this enables column pruning in later passes and gives the
    optimizer accurate size statistics.

    Args:
        session: The session to read the result in. Defaults to the session of ``df``.
        tasks: The number of shuffle partitions. By default, Spark chooses it.
    """
    session = session or df.sparkSession
    path = f"{ScratchFolder(session).path}/rows"
    with with_shuffle_tasks(df, tasks) if tasks else nullcontext(df) as output_df:
        output_df.write.parquet(path)
    return session.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
