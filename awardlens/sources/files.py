"""File operations missing from the DataFrame API, for any Hadoop file system the session can access."""

import hashlib
import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that it resolves identically in every process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_relative_paths(spark: SparkSession, folder: str, depth: int = 1) -> list[str]:
    """List the sorted relative paths ``depth`` levels below a folder, excluding those Spark treats as hidden.

    Returns an empty list if the folder does not exist. Each level is listed with a single JVM call.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    level_paths = root = fs.makeQualified(hadoop_path)
    for _ in range(depth):
        level_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(level_paths)
        )
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(level_paths)
        .mkString("\n")
        .splitlines()
    )
    prefix = f"{root.toString().rstrip('/')}/"
    split_paths = (path.removeprefix(prefix).split("/") for path in paths)
    return sorted(
        "/".join(parts)
        for parts in split_paths
        if len(parts) == depth and not any(part[0] in "_." for part in parts)
    )


def list_files_by_folder(
    spark: SparkSession, root: str, depth: int = 1
) -> dict[str, list[str]]:
    """Map the relative path of each folder ``depth`` levels below ``root`` to its file names."""
    files_by_folder: dict[str, list[str]] = {}
    for path in list_relative_paths(spark, root, depth + 1):
        folder, _, name = path.rpartition("/")
        files_by_folder.setdefault(folder, []).append(name)
    return files_by_folder


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to a new path on the same file system."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}")


def read_json_sidecar(spark: SparkSession, path: str) -> dict:
    """Read a table's small JSON sidecar file. Return an empty dict if it is missing, truncated or malformed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return {}


def create(spark: SparkSession, path: str):
    """Open an output stream that creates or overwrites a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.create(hadoop_path, True)


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Create or overwrite a JSON sidecar file for :func:`read_json_sidecar`."""
    with closing(create(spark, path)) as stream:
        stream.write(json.dumps(note, indent=1, sort_keys=True).encode())


def fingerprint(*parts: object) -> str:
    """Return a SHA-256 digest of the values that is stable across runs and safe for names and sidecar files."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()


class ManagedFolder:
    """A folder with a new, unique name under ``parent``. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits. The folder must already exist."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
