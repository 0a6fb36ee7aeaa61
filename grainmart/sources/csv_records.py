"""Read large CSV files in parallel although quoted values hold line breaks.

A line break ends a record only where an even number of quotes stands before it.
One pass counts the quotes in each split of a file; their running sum tells
whether a split begins inside a quoted value. A second pass then joins lines to
records, each split on its own. Only records that reach over the end of a split,
one for each at most, are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "file string, start long, first long, begins boolean, complete boolean, record string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines in file order within each split; a split is known by its file and first byte."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))


def _open_splits(lines: DataFrame) -> set[tuple[str, int]]:
    """The splits that begin inside a quoted value. Spark's own plan has an entry for each split, too."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    odd = lines.groupBy("file", "start").agg((F.sum(quotes) % 2).alias("odd")).orderBy("file", "start").collect()
    found = set()
    for _, splits in groupby(odd, key=lambda r: r["file"]):
        splits = list(splits)
        before = accumulate((r["odd"] for r in splits), initial=0)
        found |= {(r["file"], r["start"]) for r, n in zip(splits, before) if n % 2}
    return found


def records(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``record``: the text of every record below a path, without the first one of each file, its header."""
    lines = _lines(spark, path)
    opened = _open_splits(lines)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, inside, begun, held, n = None, False, True, None, 0

        def part(texts: pa.Array, begins: list[bool], complete: bool) -> pa.RecordBatch:
            size = len(texts)
            return pa.RecordBatch.from_arrays(
                [pa.array([split[0]] * size, pa.string()), pa.array([split[1]] * size, pa.int64()), pa.array(np.arange(n, n + size)),
                 pa.array(begins, pa.bool_()), pa.array([complete] * size, pa.bool_()), texts],
                ["file", "start", "first", "begins", "complete", "record"])

        def rest() -> Iterator[pa.RecordBatch]:
            """What is left at the end of a split: its last record, or the beginning of one."""
            if held is not None and len(held):
                yield part(_joined(held, [0]), [begun], begun and not inside)

        for batch in batches:
            starts = batch["start"].to_numpy()
            edges = np.flatnonzero((np.diff(starts) != 0) | pc.not_equal(batch["file"][1:], batch["file"][:-1]).to_numpy(zero_copy_only=False))
            for a, b in zip([0, *(edges + 1)], [*(edges + 1), len(batch)]):
                key = (batch["file"][a].as_py(), int(starts[a])) if b > a else split
                if key != split:
                    yield from rest()
                    split, held, n = key, None, 0
                    inside = key in opened
                    begun = not inside
                lines = batch["line"].slice(a, b - a)
                odd = np.cumsum(pc.count_substring(lines, '"').to_numpy()) % 2 == 1
                # A line begins a record unless the quotes before it leave a value open.
                new = np.flatnonzero(~(np.concatenate([[False], odd[:-1]]) ^ inside))
                inside = bool(inside ^ odd[-1])
                before = len(held) if held is not None else 0
                held = lines if held is None else pa.concat_arrays([held, lines])
                at = [0, *(new + before)] if before or not len(new) or new[0] else list(new)
                if len(at) > 1:
                    whole = _joined(held.slice(0, at[-1]), at[:-1])
                    if not begun:
                        yield part(whole[:1], [False], False)
                        whole, n = whole[1:], n + 1
                    yield part(whole, [True] * len(whole), True)
                    n += len(whole)
                    held, begun = held.slice(at[-1]), True
        yield from rest()

    parts = lines.mapInArrow(join, PART)
    header = F.col("start").eqNullSafe(0) & (F.col("first") == 0) & F.col("begins")
    whole = parts.where(F.col("complete") & ~header).select("record")
    record = F.sum(F.col("begins").cast("long")).over(Window.partitionBy("file").orderBy("start", "begins"))
    pieces = F.sort_array(F.collect_list(F.struct("start", "begins", "record")))
    torn = (parts.where(~F.col("complete")).withColumn("number", record).groupBy("file", "number")
            .agg(F.array_join(F.transform(pieces, lambda x: x["record"]), "\n").alias("record"), F.min("start").alias("start"), F.min("first").alias("first")))
    return whole.unionByName(torn.select("record"))


def _joined(lines: pa.Array, starts: list[int]) -> pa.Array:
    """The lines from each start to the next as one text."""
    offsets = pa.array([*starts, len(lines)], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")


def read(spark: SparkSession, path: str, schema: StructType, options: dict) -> DataFrame:
    """The columns of all records. Empty lines are no records; a carriage return before a record's line break is part of the break."""
    text = F.regexp_replace("record", "\r$", "")
    found = records(spark, path).select(text.alias("record")).where(F.col("record") != "")
    parsed = F.from_csv("record", schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options)
    return found.select(parsed.alias("r")).select("r.*")
