"""The manifest against a plain recursive one, on small tables that the tests build."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from barlake.llm import manifest

FIELDS = ("doc_id", "source", "text")
SCHEMA = "doc_id long, source string, text string, place long, digest string, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of a list of digests, and the siblings of each of them, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            start = at[k] // 16 * 16
            path.append(("".join(nodes[start : at[k]]), "".join(nodes[at[k] + 1 : start + 16])))
            at[k] //= 16
        nodes = [digest("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_manifest(rows):
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    rows = sorted(rows, key=lambda r: (order(r[1]), order(r[0]), leaf(r)))
    groups = [[*g] for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, tops = tree([top for top, _ in trees])
    return sorted(
        (str(row[0]), leaf(row), top, root, path + further)
        for g, (top, paths), further in zip(groups, trees, tops) for row, path in zip(g, paths)
    )


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [300, 2, 16, 33], [1] * 40])
def test_manifest_equals_a_recursive_one(spark, sizes):
    rows = [(1000 * g + 7 * k, f"s{g}é", f"Text {k}") for g, n in enumerate(sizes) for k in range(n)]
    docs = spark.createDataFrame([(*r, 1, "d", "t") for r in rows], SCHEMA).repartition(5)
    found = manifest.build_manifest(docs, FIELDS, "source", "doc_id").collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in found) == plain_manifest(rows)


def test_changed_rows_fail_and_others_pass(spark):
    rows = [(None, None, None), (1, None, ""), (1, None, ""), (2, "a", None), (3, "a", "One"), (4, "a", "two"), (5, "Z", "x" * 300_000)]
    docs = spark.createDataFrame([(*r, 1, "d", "t") for r in rows], SCHEMA)
    lowered = manifest.row_digest([F.col("doc_id"), F.col("source"), F.lower("text")])
    found = manifest.build_manifest(docs, FIELDS, "source", "doc_id", {"received": lowered})
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in found.collect()) == plain_manifest(rows)
    passed = found.select("doc_id", (manifest.folded_root(F.col("received"), F.col("siblings")) == F.col("root")).alias("same")).collect()
    assert sorted(r.doc_id for r in passed if not r.same) == [3] and len(passed) == 7
    assert manifest.build_manifest(docs.limit(0), FIELDS, "source", "doc_id").count() == 0
