"""Line deduplication: passages of three lines that an earlier document, or an earlier place, already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.llm.columns import let


def line_windows(text: Column, size: int) -> Column:
    """Overlapping windows of ``size`` lines: hash and line numbers of each. Blank lines don't count."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(" \t\r\x0b\f")).alias("line")))
    filled = F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(x["at"], F.xxhash64(x["line"]).alias("h")))
    return let(filled, lambda all_: F.transform(
        F.when(F.size(all_) >= size, F.sequence(F.lit(1), F.size(all_) - size + 1)),
        lambda i: let(F.slice(all_, i, size), lambda w: F.struct(F.xxhash64(w["h"]).alias("h"), w["at"].alias("at")))))


def remove_repeated_lines(docs: DataFrame, size: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove the lines of every window that stands earlier in the corpus.

    Earlier means a smaller id, or the same id and a smaller line number. All
    rows and columns stay; ``text`` loses the lines, and ``n_lines_removed`` is
    new. Blank lines stay. Texts of fewer filled lines than a window, and null
    texts, stay as they are. Rows with the same id and text are one document; a
    null id comes before all others.
    """
    same_text = F.xxhash64(text)
    windows = (docs.select(F.col(id).alias("id"), same_text.alias("text_hash"), F.explode(line_windows(F.col(text), size)).alias("w"))
               .select("id", "text_hash", "w.h", "w.at"))
    place = F.struct("id", "text_hash", "at")
    repeated = (windows.groupBy("h").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
                .select(F.col("h").alias("same"), "first"))
    # Null-safe, so that both sides get a shuffle of their own: only then can Spark split a passage that very many documents share.
    cuts = (windows.join(repeated, windows["h"].eqNullSafe(repeated["same"])).where(place > F.col("first"))
            .groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash")).agg(F.collect_set("at").alias("_cuts")))
    left = F.array_join(F.transform(F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("i"))),
        lambda x: ~F.array_contains("_cut", x["i"])), lambda x: x["line"]), "\n")
    return (docs.join(cuts, docs[id].eqNullSafe(F.col("_id")) & (same_text == F.col("_text_hash")), "left")
            .withColumn("_cut", F.array_distinct(F.flatten("_cuts")))
            .withColumn("n_lines_removed", F.coalesce(F.size("_cut"), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.col("_cut").isNull(), F.col(text)).otherwise(left))
            .withColumn("n_lines_removed", F.greatest("n_lines_removed", F.lit(0)))
            .drop("_id", "_text_hash", "_cuts", "_cut"))
