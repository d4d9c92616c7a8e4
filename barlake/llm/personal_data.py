"""Personal data: known forms, and identifiers of unknown form found by the words around them.

Matches of the known forms are the seeds. The word before or after an identifier is a lexical pattern. Patterns and the
identifiers that they surround make a graph: a pattern is reliable if known identifiers in it far outnumber doubtful ones, and
what reliable patterns surround counts as known in the next pass. In the end they name identifiers that no form covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.spans import SPAN, matches, with_overlaps, written
from barlake.llm.staging import stage

#: The known forms, in order. Possessive quantifiers and the look-behinds change no match; they keep the
#: time for long runs of one character in proportion to their length.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Neighbouring words that each hold a digit or an at sign.
IDENTIFIER = r"(?<![^\x20\t\n])[^\x20\t\n0-9@]*+[0-9@][^\x20\t\n]*+(?:\x20[^\x20\t\n0-9@]*+[0-9@][^\x20\t\n]*+)*+"
CONTEXT = "context"
#: The patterns of identifiers beside a sign or the text's edge. They name nothing, but tell what else such places hold.
NO_WORD = ("before ", "after ")
#: A pattern with a smaller share of known identifiers speaks against the others in it.
OPPOSING = 0.25


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = lambda c: F.when(c > 4, c * 2 - 9).otherwise(c * 2)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    summed = F.transform(values, lambda c, i: F.when(i % 2 == 1, doubled(c)).otherwise(c))
    return F.aggregate(summed, F.lit(0), lambda total, c: total + F.coalesce(c, F.lit(0))) % 10 == 0


def _known(text: Column) -> dict[str, Column]:
    found = {kind: matches(text, form) for kind, form in FORMS.items()}
    octets = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
    found["ip"] = F.filter(found["ip"], lambda s: s["found"].rlike(octets))
    found["card"] = F.filter(
        found["card"], lambda s: F.when(F.length(_digits(s["found"])).between(13, 19), _passes_luhn(_digits(s["found"]))).otherwise(False)
    )
    found["phone"] = F.filter(found["phone"], lambda s: F.length(_digits(s["found"])).between(9, 15))
    return found


def _word(text: Column, last: bool) -> Column:
    """The last or first word of the text between two runs, in lower case and without punctuation."""
    plain = F.btrim(F.translate(text, "\t\n", "  "))
    return F.regexp_replace(F.lower(F.substring_index(plain, " ", -1 if last else 1)), r"[^\p{L}]", "")


def _reliable_patterns(sightings: DataFrame, passes: int, min_identifiers: int, min_score: float) -> DataFrame:
    """The patterns that pass, from rows of `pattern`, `identifier` and `seed`.

    An identifier of unknown form says nothing about a pattern until others speak for or against it: a reliable pattern
    makes it a seed of the next pass; otherwise a pattern that mostly holds unknown ones makes it evidence against all its patterns.
    """
    edges = stage(sightings.groupBy("pattern", "identifier").agg(F.max("seed").cast("int").alias("seed")))
    scored = edges.withColumn("likely", F.col("seed"))
    for k in range(passes):
        totals = scored.groupBy("pattern").agg(F.sum("likely").alias("seeds"), F.count("*").alias("identifiers"))
        opposed = (F.col("identifiers") >= min_identifiers) & (F.col("seeds") < F.col("identifiers") * OPPOSING)
        totals = stage(totals.withColumn("opposed", opposed))
        doubted = edges.join(totals.where("opposed").select("pattern"), "pattern").select("identifier").distinct().withColumn("doubted", F.lit(1))
        against = scored.where("likely = 0").join(doubted, "identifier").groupBy("pattern").agg(F.count("*").alias("against"))
        score = F.col("seeds") / (F.col("seeds") + F.coalesce("against", F.lit(0)) + 1)
        enough = (F.col("seeds") >= min_identifiers) & (score >= min_score) & ~F.col("pattern").isin(*NO_WORD)
        patterns = stage(totals.join(against, "pattern", "left").where(enough).select("pattern"))
        if k < passes - 1:
            vouched = edges.join(patterns, "pattern").select("identifier").distinct().withColumn("vouched", F.lit(1))
            scored = edges.join(vouched, "identifier", "left").withColumn("likely", F.greatest("seed", F.coalesce("vouched", F.lit(0))))
    return patterns


def find_personal_data(documents: DataFrame, passes: int = 3, min_identifiers: int = 10, min_score: float = 0.9) -> DataFrame:
    """`doc_id`, one array of spans per known form, and `context`, spans that only their surroundings give away.

    A span has `start`, `stop` and `found`. A pattern counts as reliable if at least `min_identifiers` different known
    identifiers were seen in it and they make up `min_score` or more of the evidence after `passes` passes. A null text counts as empty; every row
    gives a row. Rows with the same `doc_id` and text share their findings.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    # Where a run of digits and at signs is, and the words next to it.
    between = F.split("text", IDENTIFIER, -1)
    runs = F.transform(
        F.arrays_zip(matches(F.col("text"), IDENTIFIER).alias("run"), between.alias("left"), F.slice(between, F.lit(2), F.size(between)).alias("right")),
        lambda s: F.struct(*(s["run"][c].alias(c) for c in ("start", "stop", "found")), _word(s["left"], True).alias("before"), _word(s["right"], False).alias("after")),
    )
    # The text after the last run has none of its own.
    runs = F.filter(runs, lambda s: s["start"].isNotNull())
    parsed = stage(rows.select("doc_id", "version", *(spans.alias(kind) for kind, spans in _known(F.col("text")).items()), runs.alias("runs")))
    seen = with_overlaps(parsed, ["doc_id", "version"], "runs", F.concat(*FORMS)).withColumnsRenamed({"span": "run", "overlaps": "seed"})
    sides = F.array(F.concat(F.lit("before "), "run.before"), F.concat(F.lit("after "), "run.after"))
    sightings = seen.select("doc_id", "version", "seed", "run", F.explode(sides).alias("pattern"))
    patterns = _reliable_patterns(sightings.select("pattern", F.xxhash64("run.found").alias("identifier"), "seed"), passes, min_identifiers, min_score)
    span = F.struct(F.col("run.start").alias("start"), F.col("run.stop").alias("stop"), F.col("run.found").alias("found"))
    found = stage(
        sightings.where("NOT seed").join(patterns, "pattern").groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.array_sort(F.collect_set(span)).alias(CONTEXT))
    )
    joined = parsed.join(found, parsed["doc_id"].eqNullSafe(found["_id"]) & (parsed["version"] == found["_version"]), "left")
    return joined.select("doc_id", *FORMS, F.coalesce(CONTEXT, F.array().cast(f"array<{SPAN}>")).alias(CONTEXT))


def summarise_personal_data(found: DataFrame) -> DataFrame:
    """Counts per known form, a digest of their places, and all places, of what `find_personal_data` returns."""
    known = F.concat(*(written(kind, F.col(kind)) for kind in FORMS))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(F.concat_ws(",", known), 256).alias("base_sha256"),
        F.concat_ws(",", known, written(CONTEXT, F.col(CONTEXT))).alias("spans"),
    )
