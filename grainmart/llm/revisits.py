"""Web archive captures that only say "not modified", resolved to the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified response may update; all others stay as they were stored.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
NOT_MODIFIED = 304


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, without the scheme's own port or a fragment, and a path of at least ``/``."""
    parts = r"(?s)^\s*([^:/?#]+)://([^/?#]*)([^?#]*)(\?[^#]*)?.*$"
    scheme, host, path, query = (F.regexp_extract(url, parts, i) for i in (1, 2, 3, 4))
    scheme, host = F.lower(scheme), F.lower(host)
    host = (F.when(scheme == "http", F.regexp_replace(host, ":(80)?$", "")).when(scheme == "https", F.regexp_replace(host, ":(443)?$", ""))
            .otherwise(F.regexp_replace(host, ":$", "")))
    full = F.concat(scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path), query)
    return F.when(url.rlike(parts), full).otherwise(url)


def lower_names(headers: Column) -> Column:
    """Headers with names in lower case. Values of names that differ only in case are joined by a comma; null has no headers."""
    headers = F.coalesce(headers, F.create_map().cast("map<string,string>"))
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    joined = F.map_from_arrays(names, F.transform(names, lambda name: F.array_join(F.transform(F.array_sort(F.map_entries(
        F.map_filter(headers, lambda key, _: F.lower(key) == name))), lambda e: e["value"]), ", ")))
    return F.when(F.size(names) < F.size(headers), joined).otherwise(F.transform_keys(headers, lambda name, _: F.lower(name)))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give every not-modified capture the body and headers it stands for.

    ``captures`` has ``record_id`` (unique), ``url``, ``fetched_at``, ``status``,
    ``headers`` (map, names in any case) and ``body``. A capture with status 304
    is a revisit; one with status 200 is a full response. Each revisit takes the
    latest earlier full response of its canonical URL (ties: the largest
    record_id). They match if no validator that both have (ETag, Last-Modified)
    differs, and at least one is shared.

    All rows and columns stay. New columns: ``resolution`` (``full``, ``resolved``,
    ``no earlier response``, ``other validators`` or ``not resolvable`` for other
    status codes and rows without URL or time) and ``resolved_from``. Resolved
    revisits get the stored body, and its headers updated by the permitted ones.

    A URL's captures are searched hour by hour: within each hour, and then from hour
    to hour by each one's last response alone. No task needs a URL's whole history.
    """
    rows = captures.withColumn("headers", lower_names(F.col("headers")))
    small = rows.select("record_id", canonical_url(F.col("url")).alias("page"), F.col("fetched_at").alias("at"),
                        F.date_trunc("hour", "fetched_at").alias("hour"), "status", F.col("headers")["etag"].alias("etag"),
                        F.col("headers")["last-modified"].alias("modified")).where("page is not null and at is not null")
    response = F.when(F.col("status") == 200, F.struct("at", "record_id", "etag", "modified"))
    earlier_then = Window.partitionBy("page", "hour").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    within = (small.withColumn("moment", F.unix_micros("at")).withColumn("within", F.max(response).over(earlier_then))
             .where(F.col("status") == NOT_MODIFIED))
    before = (small.groupBy("page", "hour").agg(F.max(response).alias("last"))
              .withColumn("before", F.max("last").over(Window.partitionBy("page").orderBy("hour")
                                                       .rowsBetween(Window.unboundedPreceding, -1)))
              .select("page", "hour", "before"))
    found = within.join(before, ["page", "hour"]).withColumn("source", F.coalesce("within", "before"))
    agrees = [F.col(v) == F.col(f"source.{v}") for v in ("etag", "modified")]
    valid = F.coalesce(*agrees, F.lit(False)) & F.coalesce(agrees[1], F.lit(True))
    links = found.select(F.col("record_id").alias("_revisit"), F.col("source.record_id").alias("_source"), valid.alias("_valid"))
    stored = rows.where("status = 200").select(F.col("record_id").alias("_stored"), F.col("headers").alias("_headers"),
                                               F.col("body").alias("_body"))
    done = F.col("_stored").isNotNull()
    resolution = (F.when(F.col("_revisit").isNull(), "not resolvable").when(F.col("_source").isNull(), "no earlier response")
                  .when(~F.col("_valid"), "other validators").otherwise("resolved"))
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter("_headers", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    is_revisit = F.coalesce(F.col("status") == NOT_MODIFIED, F.lit(False))
    # Only revisits are joined; captures that have their own body never travel for themselves.
    revisits = (rows.where(is_revisit).join(links, F.col("record_id") == F.col("_revisit"), "left")
                .join(stored, (F.col("_source") == F.col("_stored")) & F.col("_valid"), "left")
                .withColumns({"resolution": resolution, "resolved_from": F.col("_stored"),
                              "headers": F.when(done, merged).otherwise(F.col("headers")),
                              "body": F.when(done, F.col("_body")).otherwise(F.col("body"))})
                .drop("_revisit", "_source", "_valid", "_stored", "_headers", "_body"))
    others = rows.where(~is_revisit).withColumns({
        "resolution": F.when(F.col("status") == 200, "full").otherwise("not resolvable"),
        "resolved_from": F.lit(None).cast(dict(captures.dtypes)["record_id"])})
    return others.unionByName(revisits)
