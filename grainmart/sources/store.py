"""Where a build keeps its tables.

Tables lie as Parquet in a folder of this application, inside the shared folder.
A table written again gets a new folder, so that results taken from the old one
can still be read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

#: Ids are long random texts; this makes them half as long, which Spark's default does not.
COMPRESSION = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """A folder that every executor can reach: ``spark.checkpoint.dir``, or where it is unset, one in the warehouse."""
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written to the shared folder, so that later steps don't compute them again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class TableStore:
    """Writes tables, each to a folder of its own, and removes those that nobody needs any more."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or f"{shared_folder(spark)}/grainmart-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def new_folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}-{uuid.uuid4().hex[:8]}"

    def write(self, layer: str, name: str, df: DataFrame, partition_by: str | None = None) -> tuple[str, DataFrame]:
        """Write a table; its folder, and the table as read back.

        With ``partition_by``, rows lie in one folder for each value of that
        column, and a filter on it reads only the folders that can match. Every
        task writes its part of each of them, so that no row is shuffled for it.
        """
        folder = self.new_folder(layer, name)
        self.written.add(folder)
        writer = df.write.option("compression", COMPRESSION)
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
        return folder, self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)

    def keep_only(self, folders: Iterable[str]) -> None:
        """Delete the tables that this store has written to other folders."""
        for folder in self.written - set(folders):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(folder)
