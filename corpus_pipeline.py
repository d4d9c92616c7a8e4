"""From raw documents to a training mix: each stage takes documents and returns those it keeps.

Every stage is a function of (spark, documents, folder); `folder` holds the `benchmark` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import boilerplate_lines, decontamination, language_id, mixing, near_duplicates
from barlake.llm.queries import WEIGHTS, source_tree
from barlake.llm.staging import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, or without a trace of a known one; one without a `lang` label gets the language found."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs))
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") > 0))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many pages of a source repeat."""
    cleaned = boilerplate_lines.drop_boilerplate(docs, F.col("source"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(stage(leaks), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for the target weights, with `n_tokens` and `copies`, the times each is repeated."""
    return mixing.mix_sources(docs, source_tree(), WEIGHTS, whole_rows=True)


STAGES = [
    ("language", identify_language),
    ("boilerplate lines", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir))
    return docs
