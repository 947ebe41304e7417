"""Small-file I/O and directory listing for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    path_iter = _get_jvm_class(
        spark, "commons.collections4.IteratorUtils"
    ).arrayIterator(paths)
    listing = _get_jvm_class(spark, "commons.lang3.StringUtils").join(path_iter, "\r\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file Spark listed for a scan, including skipped files."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, _get_jvm_class(spark, "spark.sql.Encoders").STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
