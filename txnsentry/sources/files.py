"""Path utilities and small-file I/O for any Hadoop-compatible file system."""

import json
import re
import uuid
from itertools import count, takewhile
from typing import Any

from pyspark.sql import SparkSession

from txnsentry.errors import InputError

# Every saved model directory contains this file. It is written last, so it also serves as the commit marker.
MODEL_FILE = "model.json"

# Directories created by this run. Only these may be deleted.
_created_dirs: set[str] = set()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at this exact path, without glob expansion."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches at least one file or directory."""
    fs, path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths matching a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def list_hidden_files(spark: SparkSession, base_dir: str, suffix: str) -> list[str]:
    """Recursively list relative paths of files ending in ``suffix`` that Spark skips due to a '_' or '.' prefix."""
    dir_globs = takewhile(
        lambda dir_glob: glob_exists(spark, f"{dir_glob}/*"),
        (base_dir + "/*" * n for n in count()),
    )
    matches = [
        (depth, path)
        for depth, dir_glob in enumerate(dir_globs)
        for path in glob_paths(spark, f"{dir_glob}/[_.]*{suffix}")
    ]
    return ["/".join(path.split("/")[-1 - depth :]) for depth, path in matches]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_path_depth(spark: SparkSession, location: str) -> int:
    """Count path components from the root, stopping before the first one that contains a wildcard."""
    return _get_fs_and_path(
        spark, re.sub(r"[^/]*[*?\[{].*", "", qualify_path(spark, location))
    )[1].depth()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under ``location``, or 0 if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def track_dir_if_new(spark: SparkSession, directory: str) -> None:
    """Track a directory that this run is about to create so it can be deleted later. Existing ones are not tracked."""
    if not exists(spark, directory):
        _created_dirs.add(qualify_path(spark, directory))


def remove_dir_if_tracked(spark: SparkSession, directory: str) -> bool:
    """Recursively delete a directory if this run created it, and return whether it was deleted."""
    if (qualified_path := qualify_path(spark, directory)) not in _created_dirs:
        return False
    _created_dirs.remove(qualified_path)
    fs, path = _get_fs_and_path(spark, qualified_path)
    return fs.delete(path, True)


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def reserve_output_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """Reserve and return ``<base_dir>/<name>`` as an output path that reruns may overwrite.

    The first call writes an ownership marker next to the path. If the path exists without a marker, raises
    ``InputError`` to avoid overwriting data that txnsentry did not write.
    """
    path = f"{base_dir}/{name}"
    marker_path = f"{base_dir}/_{name}.txnsentry"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise InputError(
                f"{path} exists and was not written by txnsentry; choose another folder"
            )
        write_json(spark, marker_path, {"output": name})
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    fs, path = _get_fs_and_path(spark, source)
    if not fs.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a small JSON document via a temporary file, so a crash never leaves a partial file at ``location``."""
    temp_path = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(path)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    commit_file(spark, temp_path, location)


def commit_file(spark: SparkSession, temp_path: str, location: str) -> None:
    """Commit a fully written file to ``location`` with a single rename, overwriting any existing file."""
    fs, path = _get_fs_and_path(spark, location)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, _get_fs_and_path(spark, temp_path)[1], path, options)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
