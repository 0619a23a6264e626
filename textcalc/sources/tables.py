"""Named Parquet tables that live side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, tasks: int | None = None) -> DataFrame:
    """Read ``folder/name.parquet``; filters and projections reach the scan.

    ``tasks`` shuffles the rows over so many tasks. That only helps a table
    whose files hold fewer row groups than the cluster has cores.
    """
    df = spark.read.parquet(table_path(folder, name))
    return df.repartition(tasks) if tasks else df


# The file stream source skips files older than this relative to the newest
# file it has seen (seven days by default). Late copies that keep an old
# modification time must still be read, so the limit is set out of reach.
NO_FILE_AGE_LIMIT = "36500d"


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``folder/name.parquet`` (a file, or a folder of part files) as a stream.

    The file stream source needs a folder, so a single-file table is read
    through its parent folder with a glob filter on its name.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_FILE_AGE_LIMIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
