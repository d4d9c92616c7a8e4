"""Boilerplate lines: short ones that a good part of a site's pages repeat, and long passages copied from page to page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.staging import stage

#: A line with more words is a passage: several pages hold it only if they copy it.
PASSAGE_WORDS = 50


def _key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line))


def drop_boilerplate(documents: DataFrame, host: Column, max_ratio: float = 0.06, min_pages: int = 5) -> DataFrame:
    """`documents` with `text` rid of boilerplate lines, and `n_dropped_lines`; all other columns stay.

    A line is boilerplate on a host if more than `max_ratio` of the host's pages, and at least `min_pages`,
    contain it. A line of more than `PASSAGE_WORDS` words is boilerplate from `min_pages` pages on, however large the
    host is, but one of these pages keeps it. Pages with the same text count as one, so that a page with many copies does
    not make its own lines boilerplate. Lines are compared without blanks around them; blank ones stay. A page of
    nothing but boilerplate is a copy of others rather than a page with a frame around it, and keeps its text for
    near-duplicate removal to judge. A null text stays null; pages without a host form one host of their own.
    """
    site, page = F.coalesce(host.cast("string"), F.lit("")), F.xxhash64("text")
    every = F.split("text", "\n")
    long = lambda line: F.regexp_count(line, F.lit(r"\S+")) > PASSAGE_WORDS
    keys = lambda lines: F.array_distinct(F.transform(lines, _key))
    pages = documents.where("text IS NOT NULL").select(
        site.alias("host"), page.alias("page"), keys(F.filter(every, lambda line: ~long(line))).alias("lines"), keys(F.filter(every, long)).alias("passages")
    )
    # One row per different page: a page's copies meet on the hash of their text, not the text itself.
    distinct = stage(pages.groupBy("host", "page").agg(F.first("lines").alias("lines"), F.first("passages").alias("passages")))
    counted = stage(
        distinct.select("host", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line")).groupBy("host", "line").count()
    )
    totals = counted.where("line IS NULL").select("host", F.col("count").alias("pages"))
    common = counted.where(F.col("line").isNotNull() & (F.col("line") != _key(F.lit("")))).join(totals, "host")
    # A host has at most (lines per page / max_ratio) of these.
    frames = stage(
        common.where((F.col("count") > F.col("pages") * max_ratio) & (F.col("count") >= min_pages))
        .groupBy("host").agg(F.collect_set("line").alias("_frame"))
    ).withColumnRenamed("host", "_host")
    # Copied passages grow with the host, so they are listed by page.
    passages = distinct.select("host", "page", F.explode("passages").alias("line"))
    copied = stage(passages.groupBy("host", "line").agg(F.count("*").alias("count"), F.min("page").alias("keeper")).where(F.col("count") >= min_pages))
    copies = stage(
        passages.join(copied, ["host", "line"]).where("page != keeper")
        .groupBy(F.col("host").alias("_site"), F.col("page").alias("_page")).agg(F.collect_set("line").alias("_copied"))
    )
    joined = documents.join(frames, site == F.col("_host"), "left").join(copies, (site == F.col("_site")) & (page == F.col("_page")), "left")
    none = F.array().cast("array<bigint>")
    dropped = F.concat(F.coalesce("_frame", none), F.coalesce("_copied", none))
    kept = F.filter(every, lambda line: ~F.array_contains(dropped, _key(line)))
    some_left = F.exists(kept, lambda line: F.btrim(line) != "")
    changed = (F.size(dropped) > 0) & F.col("text").isNotNull() & some_left
    return joined.withColumns(
        {
            "text": F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")),
            "n_dropped_lines": F.when(changed, F.size(every) - F.size(kept)).otherwise(0).cast("long"),
        }
    ).drop("_host", "_frame", "_site", "_page", "_copied")
