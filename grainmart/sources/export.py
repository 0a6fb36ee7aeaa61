"""Export results to files and prove each file by reading it back.

A result is written, read back from storage with its own schema (no type
guessing), and compared with the rows that went into the file: by the sum of a
check column within a tolerance, or by row count.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grainmart.sources.raw import CSV_READ, CSV_WRITE

TOLERANCE = 0.01


class ReconciliationError(RuntimeError):
    """A written file does not reconcile with its source result."""


@dataclass(frozen=True)
class Reconciliation:
    check: str
    source_value: float | None
    written_value: float | None
    matches: bool


def _measures(column: str | None) -> list[Column]:
    value = F.count(F.lit(1)) if column is None else F.sum(F.col(column).cast("double"))
    return [value.cast("double").alias("value"), F.count(F.lit(1)).alias("n_rows")]


def compare(source: float | None, written: float | None, column: str | None = None, tolerance: float = TOLERANCE) -> Reconciliation:
    """Whether two sums or row counts agree; the sum of an all-NULL column never does."""
    return Reconciliation(column or "row count", source, written, None not in (source, written) and abs(source - written) <= tolerance)


def reconciliation_frame(spark: SparkSession, result: Reconciliation) -> DataFrame:
    return spark.createDataFrame(
        [(result.check, result.source_value, result.written_value, result.matches)],
        "check string, source_value double, written_value double, matches boolean")


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an exported CSV with the schema of the result it was written from."""
    return spark.read.schema(like.schema).options(**CSV_READ).csv(path)


def export(spark: SparkSession, path: str, df: DataFrame, column: str | None = None) -> tuple[Reconciliation, int]:
    """Write a result, read it back and compare it by the sum of a column or by row count; also the number of written rows.

    The result's own figure is taken while its rows are written, so that it isn't computed twice.
    """
    seen = Observation()
    write_csv(df.observe(seen, *_measures(column)), path)
    written = read_back(spark, path, df).agg(*_measures(column)).first()
    return compare(seen.get["value"], written["value"], column), written["n_rows"]


def export_and_reconcile(spark: SparkSession, folder: str,
                         exports: list[tuple[str, DataFrame, str | None]]) -> DataFrame:
    """Write each (name, result, check column) under ``folder``, read it back and reconcile.

    The exports are independent, so they run as concurrent Spark jobs. Fails
    on the first mismatch in export order, naming the file. Returns the
    manifest, which is also written beside the exports.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(exports)))) as pool:
        futures = [pool.submit(export, spark, f"{folder}/{name}", df, column) for name, df, column in exports]
        outcomes = [f.result() for f in futures]
    rows = []
    for (name, df, _), (result, n_rows) in zip(exports, outcomes):
        if not result.matches:
            raise ReconciliationError(
                f"{name}: {result.check} source={result.source_value} written={result.written_value}")
        rows.append((name, name, n_rows, len(df.columns), result.check))
    manifest = spark.createDataFrame(
        rows, "file_name string, source string, n_rows bigint, n_columns int, reconciled_on string")
    write_csv(manifest.coalesce(1), f"{folder}/_manifest")
    return manifest
