"""Shared storage utilities that work on any file system Spark can write to."""

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FINISHED = "_FINISHED"
_CREATED_FOLDERS: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder that is shared by all executors.

    In local mode, fall back to a temporary folder that lasts for the session's lifetime.
    """
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_path or _get_temp_folder(sc.master))
    return configured_path or sc.getCheckpointDir()


def _get_temp_folder(master: str) -> str:
    if master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="boxledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_target_folder(spark: SparkSession, target: str | None = None) -> str:
    """Return the output path: ``target`` if given, else a unique path in the shared folder."""
    return target or f"{get_shared_folder(spark)}/boxledger-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession) -> "Folder":
    """Create a temporary subfolder of the shared folder that is deleted on exit."""
    folder = Folder(spark, resolve_target_folder(spark))
    folder.create()
    fs, folder_path = folder._locate(".")
    fs.deleteOnExit(folder_path)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(
    rows: DataFrame, compression_level: int = 1, reader: SparkSession | None = None
) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table in the shared folder, deleted on exit.

    Unlike a checkpoint, the table supports column pruning and has a known size for join planning.
    The result is bound to the ``reader`` session, if one is given.
    """
    spark = rows.sparkSession
    path = resolve_target_folder(spark)
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": compression_level,
    }
    rows.write.options(**options).parquet(path)
    fs, folder_path = Folder(spark, path)._locate(".")
    fs.deleteOnExit(folder_path)
    return read_parquet(reader or spark, rows.schema, path)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the given Parquet paths, or return an empty DataFrame if there are none."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class Folder:
    """A folder that is considered fully written only once it has a completion marker."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, folder_path = self._locate(".")
        return fs.makeQualified(folder_path).toString()

    def mark_finished(self, metadata: str = "") -> None:
        """Atomically write the completion marker, with ``metadata`` as its content."""
        self.write_file(_FINISHED, metadata.encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically write a small new file by renaming a temporary one."""
        fs, temp_path = self._locate(f"{name}.draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, self._locate(name)[1]):
            raise OSError(f"could not write {self.path}/{name}")

    def is_finished(self) -> bool:
        fs, marker_path = self._locate(_FINISHED)
        return fs.exists(marker_path)

    def note(self) -> str:
        """Return the metadata stored in the completion marker."""
        fs, marker_path = self._locate(_FINISHED)
        stream = fs.open(marker_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of subfolders starting with ``prefix``, in ascending order."""
        fs, folder_path = self._locate(".")
        if not fs.exists(folder_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(folder_path))
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def create(self) -> None:
        """Create the folder, failing if it already exists."""
        fs, folder_path = self._locate(".")
        if fs.exists(folder_path) or not fs.mkdirs(folder_path):
            raise FileExistsError(f"cannot make {self.path} as a new folder")
        _CREATED_FOLDERS.add(self.uri())

    def remove_if_own(self) -> bool:
        """Delete the folder if this process created it, and return whether it was deleted."""
        if self.uri() not in _CREATED_FOLDERS:
            return False
        _CREATED_FOLDERS.remove(self.uri())
        fs, folder_path = self._locate(".")
        return fs.delete(folder_path, True)

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path, name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
