"""Tables kept current by upsert while rows of their sources keep arriving.

Everything is plain Parquet. The rows of each source lie in a partition for each
batch, the table's rows in a partition for each month. A batch

1. stores its source rows,
2. finds the keys that it touches,
3. computes the rows of these keys again from all their source rows, by the same
   functions that build the table from scratch,
4. writes the months that have such a key anew, by dynamic partition overwrite.

Applying a batch again writes the same partitions with the same rows, so a
replayed or half-finished batch does no harm. ``foreachBatch`` drives it for
streams, whose checkpoint remembers what has been read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmart.sources.raw import path_exists
from grainmart.sources.store import COMPRESSION, TableStore

BATCH_COLUMN = "_batch"
MONTH_COLUMN = "_month"
#: Marks where a key was before it moved to another month, so that the month it left is written even if nothing else is in it.
GONE_COLUMN = "_gone"


def semi_join(df: DataFrame, keys: DataFrame, key: str, anti: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (or, with ``anti``, is not) among ``keys``; NULL matches NULL."""
    k = keys.select(F.col(key).alias("_k"))
    return df.join(k, df[key].eqNullSafe(k["_k"]), "left_anti" if anti else "left_semi")


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions that ``df`` has rows for, and no others. Every task writes its part of each; no row is shuffled for it."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy(partition).parquet(path))


#: Reads the stored rows of a source: all, or those whose key is among the given ones.
Rows = Callable[..., DataFrame]


@dataclass
class Source:
    """An input. ``touched(batch_rows, rows)`` gives the table's keys that a batch touches.

    Rows are found by ``key``. They carry the id of the batch that brought them in
    ``_batch``, so that a later version of a row can replace an earlier one.
    """
    name: str
    columns: tuple[str, ...]
    key: str
    touched: Callable[[DataFrame, Rows], DataFrame]


class UpsertTable:
    """A table of one row per ``key``, kept below the folder ``root``.

    ``compute(rows, keys)`` returns the table's rows for the given keys (a
    one-column DataFrame). ``month_of(rows)`` gives each row's partition as an
    integer. What ``current`` returns must be read before the next batch is applied.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, sources: list[Source],
                 compute: Callable[[Rows, DataFrame], DataFrame], month_of: Callable[[DataFrame], Column]):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.sources = {s.name: s for s in sources}
        self.compute, self.month_of = compute, month_of

    def _read(self, folder: str, schema: str) -> DataFrame:
        if path_exists(self.spark, folder):
            return self.spark.read.schema(schema).parquet(folder)
        return self.spark.createDataFrame([], schema)

    def rows(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """The stored rows of a source, or those with the given keys."""
        source = self.sources[name]
        found = self._read(f"{self.root}/sources/{name}", ", ".join([f"{c} string" for c in source.columns] + [f"{BATCH_COLUMN} bigint"]))
        return found if keys is None else semi_join(found, keys, source.key)

    def _stored(self) -> DataFrame:
        columns = self.compute(self.rows, self.spark.createDataFrame([], f"{self.key} string")).schema
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
        return self._read(f"{self.root}/table", f"{kinds}, {GONE_COLUMN} boolean, {MONTH_COLUMN} int")

    def current(self) -> DataFrame:
        """The table after the latest batch."""
        return self._stored().where(~F.col(GONE_COLUMN)).drop(GONE_COLUMN, MONTH_COLUMN)

    def apply(self, batch: int, rows: dict[str, DataFrame]) -> DataFrame:
        """Upsert one batch of source rows; applying it again changes nothing."""
        # What a batch works with is written as tables: a checkpoint would compute every row twice.
        work, touched = TableStore(self.spark, f"{self.root}/work"), []
        for name, df in rows.items():
            texts = df.select(*[F.col(c).cast("string") for c in self.sources[name].columns], F.lit(batch).cast("bigint").alias(BATCH_COLUMN))
            overwrite_partitions(texts, f"{self.root}/sources/{name}", BATCH_COLUMN)
            stored = self.rows(name).where(F.col(BATCH_COLUMN) == batch)
            touched.append(self.sources[name].touched(stored, self.rows).select(self.key))
        _, keys = work.write("batch", "keys", reduce(DataFrame.unionByName, touched).distinct())
        fresh = self.compute(self.rows, keys)
        _, fresh = work.write("batch", "fresh", fresh.withColumns({GONE_COLUMN: F.lit(False), MONTH_COLUMN: self.month_of(fresh)}))

        stored = self._stored()
        place = [self.key, MONTH_COLUMN]
        _, before = work.write("batch", "before", semi_join(stored.where(~F.col(GONE_COLUMN)).select(*place), keys, self.key))
        months = [r[0] for r in fresh.select(MONTH_COLUMN).union(before.select(MONTH_COLUMN)).distinct().collect()]
        kept = semi_join(stored.where(F.col(MONTH_COLUMN).isin(months) & ~F.col(GONE_COLUMN)), keys, self.key, anti=True)
        left = before.join(fresh.select(*place), place, "left_anti").withColumn(GONE_COLUMN, F.lit(True))
        overwrite_partitions(kept.unionByName(fresh).unionByName(left, allowMissingColumns=True), f"{self.root}/table", MONTH_COLUMN)
        work.keep_only([])
        return self.current()
