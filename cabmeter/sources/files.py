"""Hadoop file system utilities for small control files, such as models, ledgers and reports."""

import json
import uuid
from typing import Any
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def child(parent: str, *names: str) -> str:
    """Join path segments onto a parent path."""
    return "/".join((parent.rstrip("/"), *names))


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return normalize_uri(fs.makeQualified(hadoop_path).toUri().toString())


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path refers to a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def check_safe_to_overwrite(path: str, df: DataFrame) -> None:
    """Raise ``FileExistsError`` if the path contains input files of ``df`` or anything other than a table.

    Spark clears a folder before overwriting it, so a mistyped output path would cause data loss.
    """
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
    if not fs.exists(hadoop_path):
        return
    output_prefix = child(qualify_path(df.sparkSession, path), "")
    if any(normalize_uri(file).startswith(output_prefix) for file in df.inputFiles()):
        raise FileExistsError(f"{path} holds the job's own input, so it isn't replaced")
    if fs.isFile(hadoop_path) or not _contains_only_table_files(fs, hadoop_path):
        raise FileExistsError(
            f"{path} holds something other than a table, so it isn't replaced"
        )


def _contains_only_table_files(fs: JavaObject, folder_glob: JavaObject) -> bool:
    """Recursively check that the matching folders contain only Spark output files and partition folders."""

    def count_matches(pattern: str) -> int:
        return len(fs.globStatus(folder_glob.suffix(pattern)) or ())

    if not (total := count_matches("/*")):
        return True
    return total == count_matches("/{_*,.*,part-*,*=*}") and _contains_only_table_files(
        fs, folder_glob.suffix("/*=*")
    )


def normalize_uri(uri: str) -> str:
    """Normalize a URI so that forms such as ``file:/a%20b`` and ``file:///a%20b`` compare equal."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


class ManagedFolder:
    """A new, uniquely named folder. The library only deletes paths it created this way in the same run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = child(parent, self.name)
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def remove(self, entry: str = "") -> None:
        """Recursively delete the folder, or only the given entry within it."""
        self._file_system.delete(self._location.suffix(f"/{entry}"), True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._location)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_into(spark: SparkSession, source_path: str, target_dir: str) -> None:
    """Atomically move a fully written file into a folder on the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source_path)
    if not fs.rename(
        hadoop_path,
        _get_fs_and_path(spark, child(target_dir, hadoop_path.getName()))[1],
    ):
        raise OSError(f"{source_path} can't be moved into {target_dir}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file. Raise ``FileNotFoundError`` if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        stream = fs.open(hadoop_path)
    except Py4JJavaError as error:
        if is_instance_of(
            spark.sparkContext._gateway,
            error.java_exception,
            "java.io.FileNotFoundException",
        ):
            raise FileNotFoundError(path) from None
        raise
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file atomically."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file atomically by renaming a temporary file, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(temp_path, hadoop_path, options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Return the parsed contents of a JSON file, or None if it doesn't exist."""
    try:
        return json.loads(read_text(spark, path))
    except FileNotFoundError:
        return None


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file atomically."""
    write_text(spark, path, json.dumps(content, indent=1) + "\n")


def pin_settings(spark: SparkSession, folder: str, **settings: str | bool) -> None:
    """Persist the settings on a folder's first use, and raise ``ValueError`` if a later run changes them."""
    path = child(folder, "_choices.json")
    pinned = read_json(spark, path)
    if pinned is None:
        write_json(spark, path, settings)
    elif pinned != settings:
        raise ValueError(
            f"{folder} was started with {pinned} and can't go on with {settings}; use a new folder"
        )
