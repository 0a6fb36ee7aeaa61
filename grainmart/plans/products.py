"""What products have in common: shared baskets, and reviews that lateness can't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmart.functions.sql import register
from grainmart.functions.stats import Z_95, pct, round_half
from grainmart.operators.joins import attach_scalars
from grainmart.plans.kpis import measured, sale_window


def products_bought_together(fct: DataFrame, *lines: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, and how much more often than chance would have it (``lift``).

    A basket is the set of products on all lines of a sale in the analysis window.
    Products of one basket meet by a join on the order, and the counts of a pair are
    combined in every task before they are shuffled, so very popular products do no harm.
    """
    sold = lines[0].select("order_id", "product_id")
    for more in lines[1:]:
        sold = sold.unionByName(more.select("order_id", "product_id"))
    baskets = sold.where("product_id IS NOT NULL").join(sale_window(fct).select("order_id"), "order_id", "left_semi").distinct()
    a, b = (baskets.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    own = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(own.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_orders_{side}")), f"product_{side}")
    everything = baskets.agg(F.count_distinct("order_id").alias("n_baskets"))
    n, n_a, n_b, total = (F.col(c).cast("double") for c in ("n_orders", "n_orders_a", "n_orders_b", "n_baskets"))
    return attach_scalars(pairs, everything).select(
        "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", (n * total / (n_a * n_b)).alias("lift"))


def product_low_score_ci(fct: DataFrame, lines: DataFrame, low: int = 2) -> DataFrame:
    """Share of low scores of each product among punctual orders of this product alone, against all such orders."""
    register(fct.sparkSession)
    orders = measured(fct).where(F.col("has_review") & ~F.col("is_late") & (F.col("n_distinct_products") == 1)).select("order_id", "review_score")
    sold = lines.select("order_id", "product_id", "category").distinct()
    counts = orders.join(sold, "order_id").groupBy("product_id").agg(
        F.max("category").alias("category"), F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("review_score") <= low).alias("n_low_orders"))
    overall = counts.agg(pct(F.sum("n_low_orders"), F.sum("n_orders"), None).alias("overall"))
    lower, upper = (round_half(F.call_function(name, F.col("n_low_orders").cast("double"), F.col("n_orders").cast("double"), F.lit(Z_95)), 2)
                    for name in ("wilson_lower", "wilson_upper"))
    return attach_scalars(counts, overall).withColumns({"ci_lower_pct": lower, "ci_upper_pct": upper}).select(
        "product_id", "category", "n_orders", "n_low_orders", pct("n_low_orders", "n_orders").alias("low_score_pct"), "ci_lower_pct", "ci_upper_pct",
        F.when(F.col("ci_lower_pct") > F.col("overall"), "worse than overall").when(F.col("ci_upper_pct") < F.col("overall"), "better than overall")
        .otherwise("not distinguishable").alias("verdict"))
