"""Helpers for small control files on any Hadoop-compatible file system (local, HDFS, S3, ...)."""

from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Append parts to a path or URI, with or without a trailing slash."""
    return "/".join([str(base).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def move_files(spark: SparkSession, source: str, destination: str) -> None:
    """Move the files in ``source``, if it exists, to ``destination``. Names must not collide."""
    fs, src_path = resolve(spark, source)
    _, dst_path = resolve(spark, destination)
    if fs.exists(src_path):
        fs.mkdirs(dst_path)
        for status in fs.listStatus(src_path):
            if not fs.rename(
                status.getPath(), dst_path.suffix(f"/{status.getPath().getName()}")
            ):
                raise OSError(f"Could not move {status.getPath()} to {destination}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
