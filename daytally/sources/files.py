"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from functools import lru_cache
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@lru_cache(1)
def _get_hadoop_handles(context):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _locate(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI using Spark's Hadoop configuration."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_name_suffixes(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted suffixes of entry names starting with ``prefix``, or an empty list if the folder is missing."""
    fs, hadoop_path = _locate(spark, folder)
    names = (
        (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if exists(spark, folder)
        else ()
    )
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create(spark: SparkSession, path: str, content: bytes = b"") -> bool:
    """Create a small file if it doesn't exist, and return whether it was created."""
    fs, hadoop_path = _locate(spark, path)
    try:
        stream = fs.create(hadoop_path, False)
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    with closing(stream):
        stream.write(content)
    return True


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Like :func:`create`, but write text atomically by renaming a temporary file."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    create(spark, temp_path, text.encode())
    fs, hadoop_path = _locate(spark, path)
    return not fs.exists(hadoop_path) and fs.rename(
        _locate(spark, temp_path)[1], hadoop_path
    )


def move(spark: SparkSession, path: str, new_path: str, modified_ms: int) -> None:
    """Set a file's modification time and move it to ``new_path``."""
    fs, hadoop_path = _locate(spark, path)
    fs.setTimes(hadoop_path, modified_ms, -1)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"Could not create {new_path}.")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits. Fails if the path exists."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def find_last_file_number(spark: SparkSession, folder: str) -> int:
    """Return the highest of the files numbered 1, 2, 3, ..., or 0 if none. Exponential search avoids a listing."""
    last_number, step = 0, 1
    while exists(spark, f"{folder}/{last_number + step}"):
        last_number, step = last_number + step, 2 * step
    while step := step // 2:
        last_number += step * exists(spark, f"{folder}/{last_number + step}")
    return last_number
