"""Secrets: known forms, and credentials whose parts are weak alone but complete each other.

A random-looking token is no finding by itself. It becomes one when an account identifier, an access key or an endpoint stands
within the same scope, that is, close enough to belong to the same piece of configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.spans import SPAN, matches, overlaps, with_overlaps, written
from barlake.llm.staging import stage

#: The known forms, in order, with the least length of a finding's telling part.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]++""", 6),
    "access": (r"AKIA[A-Z0-9]++", 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", 24),
}
_ASSIGNED = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?"""
#: Parts of a credential. A token needs 16 characters or more, with digits and letters among them.
PARTS = {
    "identifier": r"""(?i:(?:\b|(?<=_))(?:user|username|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,})""",
    "endpoint": r"(?:https?|ftp|postgres|mysql|mongodb|redis|amqp)://[^\x20\t\n\"'<>]++",
    "token": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+",
}
#: What completes a token. An access key names an account, so it counts although its form is known.
COMPLEMENTS = ("identifier", "endpoint", "access")
LINKED = "linked"


def _known(text: Column) -> dict[str, Column]:
    found = {kind: matches(text, form) for kind, (form, _) in FORMS.items()}
    found["assign"] = F.filter(found["assign"], lambda s: F.length(F.regexp_replace(s["found"], _ASSIGNED, "")) >= FORMS["assign"][1])
    found["access"] = F.filter(found["access"], lambda s: F.length(s["found"]) >= FORMS["access"][1])
    return found


def find_secrets(documents: DataFrame, scope: int = 200) -> DataFrame:
    """`doc_id`, one array of spans per known form, and `linked`, tokens with a complementary part nearby.

    A span has `start`, `stop` and `found`. A token outside the known forms is reported if one of the `COMPLEMENTS` starts
    within `scope` code points of it. A null text counts as empty; every row gives a row. Rows with
    the same `doc_id` and text share their findings.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    parts = {part: matches(F.col("text"), form).alias(part) for part, form in PARTS.items()}
    parsed = stage(rows.select("doc_id", "version", *(spans.alias(kind) for kind, spans in _known(F.col("text")).items()), *parts.values()))
    weak = with_overlaps(parsed, ["doc_id", "version"], "token", F.concat(*FORMS)).where("NOT overlaps")
    # The interval join: both sides meet in a cell of the text as long as the scope, or in the cell next to it.
    # Parts of one kind don't overlap, so a cell holds no more of them than its length allows.
    cell = lambda c: F.floor(F.col(c) / scope)
    tokens = weak.select("doc_id", "version", F.col("span").alias("token")).withColumn("cell", cell("token.start"))
    others = parsed.select("doc_id", "version", F.explode(F.concat(*COMPLEMENTS)).alias("other"))
    others = others.select("doc_id", "version", "other", F.explode(F.array(*(cell("other.start") + k for k in (-1, 0, 1)))).alias("cell"))
    same = [tokens[c].eqNullSafe(others[c]) for c in ("doc_id", "version", "cell")]
    near = F.abs(F.col("token.start") - F.col("other.start")) <= scope
    apart = ~overlaps(F.col("token"), F.col("other"))
    linked = tokens.join(others, same[0] & same[1] & same[2] & near & apart, "left_semi")
    found = stage(
        linked.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.array_sort(F.collect_set("token")).alias(LINKED))
    )
    joined = parsed.join(found, parsed["doc_id"].eqNullSafe(found["_id"]) & (parsed["version"] == found["_version"]), "left")
    return joined.select("doc_id", *FORMS, F.coalesce(LINKED, F.array().cast(f"array<{SPAN}>")).alias(LINKED))


def summarise_secrets(found: DataFrame) -> DataFrame:
    """Counts per known form, a digest of their places, and all places, of what `find_secrets` returns."""

    def ordered(place: int, kind: str) -> Column:
        return F.transform(F.arrays_zip(F.col(f"{kind}.start").alias("start"), written(kind, F.col(kind)).alias("as")), lambda s: F.struct(s["start"], F.lit(place), s["as"]))

    def places(kinds: list[str]) -> Column:
        return F.concat_ws(",", F.transform(F.array_sort(F.concat(*map(ordered, range(len(kinds)), kinds))), lambda s: s["as"]))

    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(places(list(FORMS)), 256).alias("base_sha256"),
        places([*FORMS, LINKED]).alias("spans"),
    )
