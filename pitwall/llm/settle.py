"""Written tables between the steps of an operator.

A step whose result is read more than once, or whose lineage would otherwise grow with each
iteration, is written as Parquet under the cluster's shared folder and read back.  Lost executors
then cost only the files being written.  The files go when the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.context import new_run_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder, removed at the end of the application."""
    folder = new_run_dir(spark, name)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that nothing behind it runs again."""
    folder = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
