"""File operations not covered by the DataFrame API, for any Hadoop file system (local, HDFS, object stores)."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, fs_path = hadoop_path(spark, path)
    return filesystem.exists(fs_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    filesystem, fs_path = hadoop_path(spark, path)
    return filesystem.makeQualified(fs_path).toString()


def require_distinct_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``source`` and ``target`` are the same path: an overwrite would delete the input before it is read."""
    if qualify_path(spark, source) == qualify_path(spark, target):
        raise ValueError(
            f"cannot replace tables in {target} while reading them; name another folder"
        )


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, fs_path = hadoop_path(spark, path)
    if not filesystem.mkdirs(fs_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, fs_path = hadoop_path(spark, source)
    if not filesystem.rename(fs_path, hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    filesystem, fs_path = hadoop_path(spark, path)
    if not filesystem.exists(fs_path):
        return None
    stream = filesystem.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    filesystem, fs_path = hadoop_path(spark, path)
    stream = filesystem.create(fs_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
