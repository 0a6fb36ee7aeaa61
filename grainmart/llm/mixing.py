"""Sampling a corpus so that its tokens match target shares by source, language and topic at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmart.llm.columns import let
from grainmart.sources.store import checkpointed

#: A topic's documents are those with the most of its words; examples in four languages.
TOPICS = {
    "computing": ["api", "code", "data", "datenbank", "key", "logiciel", "password", "server", "software", "token"],
    "law": ["contrat", "copyright", "court", "gesetz", "law", "ley", "license", "licensed", "loi", "recht", "rights", "terms"],
    "commerce": ["buy", "kaufen", "order", "precio", "preis", "price", "prix", "sale", "shop", "shipping"],
}
OTHER_TOPIC = "other"
#: Up to this many combinations of values, a few dozen megabytes, go to every executor, so that the documents needn't be shuffled.
BROADCAST_ROWS = 200_000


def tokens_and_topic(text: Column, topics: dict[str, list[str]] = TOPICS) -> Column:
    """Struct of ``tokens`` (number of words) and ``topic``; ties go to the topic named first."""
    listed = F.array(*[F.lit(w) for w in sorted({w for x in topics.values() for w in x})])

    def best(found: Column) -> Column:
        hits = [F.struct(F.size(F.array_intersect(found, F.array(*map(F.lit, x)))).alias("n"), F.lit(-i).alias("rank"),
                         F.lit(name).alias("topic")) for i, (name, x) in enumerate(topics.items())]
        top = F.array_max(F.array(*hits))
        return F.when(top["n"] > 0, top["topic"]).otherwise(OTHER_TOPIC)

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return let(words, lambda w: F.struct(F.size(w).cast("long").alias("tokens"), let(F.array_intersect(w, listed), best).alias("topic")))


def target_shares(cells: DataFrame, column: str, target: float | dict[str | None, float]) -> Column | DataFrame:
    """Target share of each value: as given, or its actual share to the power ``target``."""
    values = cells.groupBy(F.col(column).alias("_value")).agg(F.sum("tokens").cast("double").alias("_tokens"))
    if isinstance(target, dict):
        given = [F.when(F.col("_value").eqNullSafe(F.lit(v)), F.lit(float(share))) for v, share in target.items()]
        return values.select("_value", F.coalesce(*given, F.lit(0.0)).alias(f"_to_{column}"))
    return values.select("_value", F.pow("_tokens", F.lit(float(target))).alias(f"_to_{column}"))


def water_level(weight: Column, limit: Column, total: Column, by: list[Column]) -> Column:
    """Factor for each group ``by`` at which the weights, none above its limit, add up to ``total``.

    If all limits together are the total, every weight reaches its limit.
    """
    fullest_last = Window.partitionBy(*by).orderBy((limit / weight).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left_out = F.sum(limit).over(Window.partitionBy(*by)) - total
    return (F.sum(limit).over(fullest_last) - left_out) / F.sum(weight).over(fullest_last)


def scaled(rows: DataFrame, weight: str, limit: str, total: Column, by: list[Column]) -> DataFrame:
    """The rows with their weights times the water level of their group."""
    levels = rows.withColumn("_level", water_level(F.col(weight), F.col(limit), total, by))
    return levels.withColumn(weight, F.col(weight) * F.max("_level").over(Window.partitionBy(*by))).drop("_level")


def sampling_rates(docs: DataFrame, targets: dict[str, float | dict[str | None, float]], budget: float | None = None,
                   rounds: int = 8) -> DataFrame:
    """Rows with one column for each target, ``tokens`` and ``probability``: one for each combination of values.

    ``docs`` has the columns named in ``targets`` and ``tokens``. Iterative
    proportional fitting scales the combinations' tokens to one marginal after
    another, until all agree. With a budget, no combination is scaled above the
    tokens it has: what a scarce one lacks comes from the others. Without one,
    the probabilities are the largest that keep the exact proportions.
    """
    columns = list(targets)
    cells = checkpointed(docs.groupBy(*columns).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    fitted = cells.withColumn("_fitted", F.col("tokens").cast("double"))
    for column, target in targets.items():
        shares = target_shares(cells, column, target)
        fitted = fitted.join(shares, fitted[column].eqNullSafe(shares["_value"])).drop("_value")
    fitted = checkpointed(fitted.where(reduce(lambda a, b: a & b, [F.col(f"_to_{c}") > 0 for c in columns])))
    if budget is not None:
        wanted = F.lit(float(budget) * (fitted.agg(F.sum("tokens")).first()[0] or 0))
        for column in columns:
            values = fitted.groupBy(F.col(column).alias("_value")).agg(F.first(f"_to_{column}").alias(f"_to_{column}"), F.sum("tokens").alias("_has"))
            values = scaled(values, f"_to_{column}", "_has", wanted, []).withColumn(f"_to_{column}", F.least(f"_to_{column}", "_has")).drop("_has")
            fitted = fitted.drop(f"_to_{column}").join(values, fitted[column].eqNullSafe(values["_value"])).drop("_value")
        fitted = checkpointed(fitted)
    for _ in range(rounds):
        for column in columns:
            if budget is None:
                now = F.sum("_fitted").over(Window.partitionBy(column))
                fitted = fitted.withColumn("_fitted", F.col("_fitted") * F.col(f"_to_{column}") / now)
            else:
                fitted = scaled(fitted, "_fitted", "tokens", F.col(f"_to_{column}"), [F.col(column)])
    rates = checkpointed(fitted.select(*columns, "tokens", (F.col("_fitted") / F.col("tokens")).alias("rate")))
    largest = 1.0 if budget is not None else rates.agg(F.max("rate")).first()[0] or 1.0
    return rates.select(*columns, "tokens", F.least(F.lit(1.0), F.col("rate") / largest).alias("probability"))


def mix(docs: DataFrame, targets: dict[str, float | dict[str | None, float]], id: str = "doc_id", budget: float | None = None) -> DataFrame:
    """Add ``probability`` and ``sampled`` to every document, so that the sampled tokens have the target shares.

    A target is a dictionary of shares (values it lacks are not sampled), or an
    exponent that the actual shares are raised to: 1 keeps them, 0 makes them
    equal. Null is a value like any other. Documents without tokens are not
    sampled. The choice depends on the id alone, so a rerun makes the same one.
    Input columns named ``probability`` or ``sampled`` are replaced.

    ``budget`` is the part of the tokens to sample, from 0 to 1. Values with fewer
    tokens than their share of it are kept whole, and the others fill the gap.
    Without a budget the shares are exact, so the scarcest combination limits
    the whole sample: a source with a single short document thins all others.
    """
    rates = sampling_rates(docs, targets, budget)
    rates = rates.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(targets)], F.col("probability").alias("_probability"))
    if rates.count() <= BROADCAST_ROWS:
        rates = F.broadcast(rates)
    same = [docs[c].eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(targets)]
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.col(id)), F.lit(1 << 52)) / float(1 << 52)
    return (docs.join(rates, reduce(lambda a, b: a & b, same), "left")
            .withColumn("probability", F.when(F.col("tokens") > 0, F.coalesce("_probability", F.lit(0.0))).otherwise(0.0))
            .withColumn("sampled", chance < F.col("probability"))
            .drop("_probability", *[f"_{i}" for i in range(len(targets))]))
