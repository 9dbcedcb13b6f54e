"""File system helpers for any storage that Spark reads: local, HDFS or an object store."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Wide decimals are mostly padding, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return Hadoop's ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def find_any_entry(spark: SparkSession, directory: str) -> str | None:
    """Return the path of an arbitrary entry in a directory, or None if it is empty."""
    fs, hadoop_path = get_file_system(spark, directory)
    return next(
        (
            f"{directory}/{status.getPath().getName()}"
            for status in fs.listStatus(hadoop_path)
        ),
        None,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    (fs, source_path), (_, target_path) = get_file_system(
        spark, source
    ), get_file_system(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if ``path`` exists."""
    fs, hadoop_path = get_file_system(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = get_file_system(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if ``path`` exists."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
