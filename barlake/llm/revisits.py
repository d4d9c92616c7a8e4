"""Web captures that say "not modified": finding the full response that a revisit record stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.staging import stage

#: Headers of a "304 Not Modified" answer that replace those of the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
VALIDATORS = ("etag", "last-modified")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, default port, fragment and the slash that ends its path, its host in lower case; the query stays as it is."""
    bare = F.regexp_replace(F.regexp_replace(F.btrim(url), r"#.*$", ""), r"^(?i:https?)://", "")
    part = lambda k: F.regexp_extract(bare, r"(?s)^([^/?]*)([^?]*)(.*)$", k)
    return F.concat(F.regexp_replace(F.lower(part(1)), r":(?:80|443)$", ""), F.regexp_replace(part(2), r"/$", ""), part(3))


def _plain(headers: Column) -> Column:
    """Headers with names in lower case; of several with one name the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    first = F.filter(F.arrays_zip(names.alias("key"), entries["value"].alias("value")), lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.map_from_entries(first)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every capture with `status`, `source_id`, and its own or its resolved `headers` and `body`.

    `captures` has `record_id`, `url`, `captured_at`, `kind` (`response` or `revisit`), `headers` (a map) and `body`. A revisit takes
    the latest response of its canonical URL captured before it. If a validator (`ETag`, `Last-Modified`) that both have
    differs, the revisit is `mismatched`, and without an earlier response `missing`; both keep their own headers and no body.
    Otherwise it is `resolved`: the body and headers of the response, with the permitted headers replaced by the revisit's.
    Of responses at one instant the highest `record_id` counts. A capture without URL or time matches nothing. `record_id` has to be unique.
    """
    rows = captures.select("record_id", "url", "captured_at", "kind", _plain(F.col("headers")).alias("headers"), "body")
    # A weak ETag (W/"x") vouches for the same content as the strong one.
    validators = [F.regexp_replace(F.col("headers")[name], r"^\s*W/", "").alias(name) for name in VALIDATORS]
    keys = stage(
        rows.where("url IS NOT NULL AND captured_at IS NOT NULL").select(
            "record_id", "kind", canonical_url(F.col("url")).alias("page"), F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), *validators
        )
    )
    # The as-of join in two steps, so that a page captured very often is not one group: the last response
    # of every earlier hour, then those within the hour.
    keys = keys.withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    response = F.when(F.col("kind") == "response", F.struct("at", "record_id", *VALIDATORS))
    hours = keys.groupBy("page", "hour").agg(F.max(response).alias("last"))
    earlier = F.last("last", ignorenulls=True).over(Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("page", "hour", earlier.alias("earlier"))
    within = F.max(response).over(Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    latest = keys.withColumn("within", within).where("kind = 'revisit'").join(hours, ["page", "hour"])
    latest = latest.withColumn("found", F.coalesce("within", "earlier"))
    differs = F.lit(False)
    for name in VALIDATORS:
        differs = differs | F.coalesce(F.col(name) != F.col("found")[name], F.lit(False))
    status = F.when(F.col("found").isNull(), "missing").when(differs, "mismatched").otherwise("resolved")
    links = stage(latest.select("record_id", status.alias("status"), F.when(status == "resolved", F.col("found.record_id")).alias("source_id")))

    revisits = rows.where("kind = 'revisit'").drop("body").join(links, "record_id", "left")
    sources = rows.where("kind = 'response'").select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), "body")
    joined = revisits.join(sources, "source_id", "left")
    update = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(update, name)), update)
    columns = ["record_id", "url", "captured_at", "kind", "status", "source_id", "headers", "body"]
    resolved = joined.withColumns({"headers": F.coalesce(merged, "headers"), "status": F.coalesce("status", F.lit("missing"))})
    others = rows.where("kind IS NULL OR kind != 'revisit'").withColumns({"status": F.lit("response"), "source_id": F.col("record_id")})
    return others.select(columns).unionAll(resolved.select(columns))
