"""Functions for SQL users."""

from __future__ import annotations

from pyspark.sql import SparkSession

# The bounds of the Wilson score interval, as ``functions.stats.wilson_bounds`` has them.
_P, _Z2 = "(successes / trials)", "(z * z / trials)"
_CENTRE = f"(({_P} + {_Z2} / 2) / (1 + {_Z2}))"
_HALF = f"(z / (1 + {_Z2}) * sqrt({_P} * (1 - {_P}) / trials + {_Z2} / (4 * trials)))"
FUNCTIONS = {
    "wilson_lower": f"CASE WHEN trials > 0 AND successes IS NOT NULL THEN greatest(0, 100 * ({_CENTRE} - {_HALF})) END",
    "wilson_upper": f"CASE WHEN trials > 0 AND successes IS NOT NULL THEN least(100, 100 * ({_CENTRE} + {_HALF})) END",
}


def register(spark: SparkSession) -> None:
    """Offer ``wilson_lower`` and ``wilson_upper`` (successes, trials, z) in the session: percent, unrounded, NULL without trials."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(successes DOUBLE, trials DOUBLE, z DOUBLE) RETURNS DOUBLE RETURN {body}")
