"""Hadoop FileSystem helpers for directory listings and marker files on any storage configured for the cluster."""

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `parent` that contain a file named `marker`."""
    fs, pattern = resolve(spark, f"{parent}/*/{marker}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def size_bytes(spark: SparkSession, directory: str) -> int:
    fs, hadoop_path = resolve(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = resolve(spark, path)
    destination = resolve(spark, new_path)[1]
    if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
        raise OSError(f"could not rename {path} to {new_path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Having no content, it cannot be seen half-written."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)
