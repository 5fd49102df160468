"""Path validation and atomic publishing on any file system that Spark can access.

Output is written to a hidden staging path and renamed into place, so readers never see partial
results. Like Structured Streaming checkpoints, this relies on atomic file system renames.
This module deletes only its own uniquely named temporary folders, never a caller-supplied path.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from fjordtally.session import get_shared_folder


def literal(path: str) -> str:
    """Escape glob syntax such as ``[2]`` or ``*`` so that Spark reads the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects, for which PySpark has no public API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path, for Python workers that cannot access Hadoop's."""
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", qualified_path), safe="/:@")
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_input(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No such input: {path}")


def require_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        raise FileNotFoundError(f"No such folder: {path}")


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"Refusing to overwrite existing output: {path}")


def glob_relative(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted paths that match a glob under a folder, relative to that folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{literal(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def count_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder and its subfolders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, note: dict) -> None:
    """Atomically write a small JSON file. Raise if the path exists."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(json.dumps(note, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def require_same_config(
    spark: SparkSession, path: str, **choices: str | bool | None
) -> None:
    """Save a job's config on its first run, and raise if a later run uses different values."""
    if not exists(spark, path):
        write_json(spark, path, choices)
        return
    saved_config = read_json(spark, path)
    if changed_keys := [
        key for key, value in choices.items() if saved_config.get(key) != value
    ]:
        raise ValueError(
            f"Cannot resume with another {' and '.join(changed_keys)}; see {path}"
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise if the target exists."""
    require_absent(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def create_temp_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/fjordtally-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/{name}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder in ``parent`` that is hidden from Spark's readers and deleted on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``output`` if the block succeeds."""
    require_absent(spark, output)
    with staging_folder(
        spark, qualify_path(spark, output).rpartition("/")[0]
    ) as staging_root:
        staging_path = f"{staging_root}/draft"
        yield staging_path
        move(spark, staging_path, output)
