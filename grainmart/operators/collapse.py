"""Grain-changing operators: collapse many rows per key to exactly one.

All of them are aggregates with map-side partial aggregation, so a hot key
(one prefix, one person, one product) is combined inside every map task
before the shuffle instead of being gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_row(df: DataFrame, order: Sequence[tuple[str, bool]], keep: Sequence[str]) -> Column:
    """Aggregate giving a struct of ``keep`` from the first row under ``order``.

    ``order`` lists (column, descending) pairs; NULLs sort last at every
    level. It is one ``min_by`` over a struct sort key, so it combines
    map-side and needs no window sort over all rows of a key.
    """
    types = dict(df.dtypes)
    fields = []
    for i, (name, desc) in enumerate(order):
        c = F.col(name)
        fields.append(c.isNull().alias(f"n{i}"))
        if desc:
            if types[name] == "timestamp_ntz":
                # An interval since a fixed instant, so that no time zone takes part.
                c = c - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            elif types[name] == "timestamp":
                c = F.unix_micros(c)
            elif types[name] == "date":
                c = F.unix_date(c)
            elif types[name] == "string":
                raise ValueError("descending text order is not supported")
            c = F.negative(c)
        fields.append(c.alias(f"v{i}"))
    return F.min_by(F.struct(*[F.col(k) for k in keep]), F.struct(*fields))


def collapse_latest(df: DataFrame, key: str | Sequence[str], order: Sequence[tuple[str, bool]],
                    keep: Sequence[str]) -> DataFrame:
    """Keep, per key, the columns of the first row under ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys).agg(first_row(df, order, keep).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{k}").alias(k) for k in keep]))


def modal_value(df: DataFrame, key: str, labels: Sequence[str], total: str | None = None) -> DataFrame:
    """Per key, the most frequent combination of ``labels``; ties by the labels ascending.

    With ``total``, a column of that name counts all rows of the key.
    """
    labels = list(labels)
    counts = df.groupBy(key, *labels).agg(F.count(F.lit(1)).alias("_n"))
    rank = F.struct(F.negative(F.col("_n")), *[f for l in labels for f in (F.col(l).isNull(), F.col(l))])
    picked = F.min_by(F.struct(*[F.col(l) for l in labels]), rank)
    rows = counts.groupBy(key).agg(picked.alias("_m"), F.sum("_n").alias(total or "_total"))
    return rows.select(key, *[F.col(f"_m.{l}").alias(l) for l in labels], *([total] if total else []))


def exact_quantile_by_key(df: DataFrame, key: str, values: Sequence[str], q: float = 0.5, step: float = 0.001,
                          large: int = 100_000) -> DataFrame:
    """Exact interpolated quantile of each value column per key (NULLs ignored; a NULL key has no row).

    Quantile q of n values is a * (1 - frac) + b * frac, where (n - 1) * q =
    i + frac and a, b are the values at the 0-based positions i and i + 1.

    The rows of a key travel once, to the task that ranks them. Only keys of more
    than ``large`` rows are split, see ``_quantile_of_large_keys``.
    """
    rows = df.where(F.col(key).isNotNull())
    # Every such key has over ``large`` rows, so there are few of them.
    split = F.broadcast(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > large).select(key))
    # Adding zero turns -0.0 into 0.0.
    rows = rows.select(key, *[(F.col(v).cast("double") + F.lit(0.0)).alias(v) for v in values]).where(F.coalesce(*values).isNotNull())
    whole = rows.join(split, key, "left_anti").repartition(key).groupBy(key).agg(*[F.percentile(v, q).alias(v) for v in values])
    return whole.unionByName(_quantile_of_large_keys(rows.join(split, key, "left_semi"), key, values, q, step))


def _quantile_of_large_keys(df: DataFrame, key: str, values: Sequence[str], q: float, step: float) -> DataFrame:
    """The quantiles of keys whose values are too many for one task.

    Values fall into intervals of width ``step``. Counts per interval tell
    which ones hold the one or two middle ranks, and only values inside these
    are ranked, so no task sees all values of a key. ``step`` decides how
    finely a key is split, never the result.
    """
    measures = F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).alias("x")) for v in values])
    counted = (df.select(key, F.explode(measures).alias("m")).select(key, "m.*").where(F.col("x").isNotNull())
               .groupBy(key, "measure", "x").agg(F.count(F.lit(1)).alias("n_equal"))
               .withColumn("interval", F.floor(F.col("x") / F.lit(step))))
    group = Window.partitionBy(key, "measure")
    position = (F.sum("n_inside").over(group) - 1) * F.lit(q)
    places = (counted.groupBy(key, "measure", "interval").agg(F.sum("n_equal").alias("n_inside"))
              .select(key, "measure", "interval", position.alias("position"), "n_inside",
                      (F.sum("n_inside").over(group.orderBy("interval")) - F.col("n_inside")).alias("before"))
              .where((F.ceil("position") >= F.col("before")) & (F.floor("position") < F.col("before") + F.col("n_inside"))))
    inside = Window.partitionBy(key, "measure", "interval").orderBy("x")
    ranked = (counted.join(places, [key, "measure", "interval"])
              .withColumn("after", F.col("before") + F.sum("n_equal").over(inside))
              .withColumn("first", F.col("after") - F.col("n_equal")))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("first")) & (rank < F.col("after")), F.col("x")))

    frac = F.max(F.col("position") - F.floor("position"))
    quantile = value_at(F.floor("position")) * (1 - frac) + value_at(F.ceil("position")) * frac
    return (ranked.groupBy(key, "measure").agg(quantile.alias("value"))
            .groupBy(key).agg(*[F.max(F.when(F.col("measure") == v, F.col("value"))).alias(v) for v in values]))


def exact_median_by_key(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Exact interpolated median per key (mean of the two middle values for an even count)."""
    return exact_quantile_by_key(df, key, values, 0.5)


def approx_median_by_key(df: DataFrame, key: str, values: Sequence[str], relative_error: float = 0.001) -> DataFrame:
    """Median within ``relative_error`` of the rank, from a fixed-size mergeable sketch per key."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return df.groupBy(key).agg(*[F.percentile_approx(v, 0.5, accuracy).alias(v) for v in values])
