"""Named jobs over a folder of tables (`documents`, `benchmark`, `labels` as `<name>.parquet`), with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import boilerplate_lines, credentials, decontamination, language_id, mixing, near_duplicates, neighbours, personal_data, toxicity
from barlake.llm import search as bm25

#: Sources of the curated domain; all others are the web.
CURATED = ("src1", "src2", "src3", "src4", "src5")
#: Target weights among siblings; languages and sources that are not named weigh 1.
WEIGHTS = {("web",): 3.0, ("curated",): 2.0, ("web", "en"): 4.0, ("curated", "en"): 3.0}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """The fold of a document: the checksum of its number as text, modulo `parts`."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def source_tree() -> dict[str, Column]:
    """The levels that target weights are set on."""
    domain = F.when(F.col("source").isin(*CURATED), "curated").otherwise("web")
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is drawn to bring the corpus to its target weights, at unchanged size."""
    return mixing.mix_sources(_table(spark, folder, "documents"), source_tree(), WEIGHTS)


def lines_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that a good part of their source's pages repeat, and without copied passages."""
    return boilerplate_lines.drop_boilerplate(_table(spark, folder, "documents"), F.col("source"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and the one of each that stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=2, percent=80)


def personal_data_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.summarise_personal_data(personal_data.find_personal_data(_table(spark, folder, "documents")))


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets."""
    return credentials.summarise_secrets(credentials.find_secrets(_table(spark, folder, "documents")))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    model = language_id.fit_languages(documents.where(~held_out))
    found = language_id.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth document, the ten others that match its text best."""
    return bm25.search(_table(spark, folder, "documents"), F.col("doc_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(3) == 1
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents.where(~held_out).join(labels, "doc_id"))
    found = toxicity.score_toxicity(documents, model)
    return found.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the twenty others with the largest inner product."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
