"""Places of regular-expression matches in texts, as array columns, and their compact written form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "struct<start:int,stop:int,found:string>"
#: Appending copies an array, so spans are appended to short ones that are joined at the end.
_TOGETHER = 256


def matches(text: Column, pattern: str) -> Column:
    """`start`, `stop` (code points, end exclusive) and `found` of all matches of `pattern`, left to right.

    The text between the matches is what splitting at them leaves, so adding up lengths gives the places.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["between"])
        stop = start + F.length(part["found"])
        span = F.struct(start.alias("start"), stop.alias("stop"), part["found"].alias("found"))
        return F.struct(stop.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    parts = F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("between"))
    none = F.array().cast(f"array<{SPAN}>")

    def placed(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(_TOGETHER)), lambda first: F.slice(parts, first, F.lit(_TOGETHER)))
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["between"]) + F.length(p["found"])))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda all, n: F.array_append(all, F.element_at(all, -1) + n))
        zipped = F.arrays_zip(blocks.alias("block"), F.slice(starts, F.lit(1), F.size(lengths)).alias("at"))
        return F.flatten(F.transform(zipped, lambda z: F.aggregate(z["block"], F.struct(z["at"].alias("at"), none.alias("spans")), step, lambda done: done["spans"])))

    # Held in an array of one, so that the text is searched once for all uses of the parts.
    spans = F.transform(F.array(parts), placed)[0]
    return F.when(F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False)), spans).otherwise(none)


def written(kind: str, spans: Column) -> Column:
    """Each span as `kind:start:stop`."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["stop"]))


def overlaps(one: Column, other: Column) -> Column:
    return (one["start"] < other["stop"]) & (other["start"] < one["stop"])


def with_overlaps(found: DataFrame, keys: list[str], spans: str, others: Column) -> DataFrame:
    """One row for each of the `spans` of a row: `keys`, `span`, and `overlaps`, whether any of the `others` shares a place with it.

    Both are arrays of spans in the text that `keys` name. They are walked through in the order of their places, not compared in pairs.
    """
    own = found.select(*keys, F.explode(spans).alias("span")).select(*keys, "span", F.col("span.start").alias("start"))
    other = found.select(*keys, F.explode(others).alias("other")).select(*keys, F.col("other.start").alias("start"), F.col("other.stop").alias("other_stop"))
    text = Window.partitionBy(*keys)
    reached = F.max("other_stop").over(text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(F.col("other_stop").isNotNull(), F.col("start"))).over(text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1))
    placed = own.unionByName(other, allowMissingColumns=True).withColumns({"reached": reached, "following": following}).where("span IS NOT NULL")
    hit = F.coalesce(F.col("reached") > F.col("start"), F.lit(False)) | F.coalesce(F.col("following") < F.col("span.stop"), F.lit(False))
    return placed.select(*keys, "span", hit.alias("overlaps"))
