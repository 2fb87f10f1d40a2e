"""Materialize intermediate results in shared storage so that they survive executor loss.

Results are deleted when the innermost enclosing ``short_lived_scratch`` block exits. Outside such
a block they are retained, since a lazily evaluated DataFrame may still need to read them.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import is_single_machine
from forecourt.sources.storage import ManagedFolder, qualify_path, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, ready to take checkpoints.

    Only a single-machine session may leave the setting out. It gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="forecourt-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not (checkpoint_dir and checkpoint_dir.startswith(qualify_path(spark, folder))):
        context.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return an unused scratch location inside the shared folder."""
    return _register_for_cleanup(_create_managed_folder(spark)).location


def new_persistent_folder(spark: SparkSession) -> str:
    """Like ``new_scratch_folder``, but for outputs: ``short_lived_scratch`` never deletes it."""
    return _create_managed_folder(spark).location


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders and checkpoints created in the block on exit, even on error.

    This includes those created by steps that the block runs through ``run_concurrently``. It can
    also decorate a job whose result reads only from the job's own output.
    """
    temp_folders: list[ManagedFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for results that are reused."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_for_cleanup(ManagedFolder.of_checkpoint(checkpointed_df))
    return checkpointed_df


def stage(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet for accurate size statistics and column pruning."""
    return _materialize_parquet(df, new_scratch_folder(df.sparkSession))


def apply_staged_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps in sequence, staging each result as the input to the next step.

    Once a result is written, the step's scratch data and the previous result are deleted. The
    shared folder therefore holds at most two results at a time, and only the final one remains.
    """
    folders: list[ManagedFolder] = []
    try:
        for step in steps:
            folders.append(_create_managed_folder(df.sparkSession))
            with short_lived_scratch():
                df = _materialize_parquet(step(df), folders[-1].location)
            if len(folders) > 1:
                folders.pop(0).remove()
        if folders:
            _register_for_cleanup(folders.pop())
        return df
    finally:
        for folder in folders:
            folder.remove()


def _materialize_parquet(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _create_managed_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder.inside(spark, join_path(get_shared_folder(spark), "forecourt"))


def _register_for_cleanup(folder: ManagedFolder) -> ManagedFolder:
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append(folder)
    return folder
