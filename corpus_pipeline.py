"""From raw documents to token files for training, in stages that each read what the one before has written.

A stage is a function of (session, documents as read from files, folder of the input tables).
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.contamination import contaminated
from starmart.llm.mixing import mix
from starmart.llm.simhash import one_per_group
from starmart.llm.storage import numbered, stored
from starmart.llm.toxicity import toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that are toxic, as the labels mark it."""
    rows = numbered(docs)
    scores = toxicity_scores(rows.select("place", "doc.doc_id", "doc.text"), jobs.read(spark, folder, "labels"), keep=("place",))
    return _without(rows, scores.where(F.col("score") >= jobs.TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that give away an item of the benchmark; items of under five words occur by chance and reject none."""
    rows = numbered(docs)
    leaks = contaminated(rows, jobs.read(spark, folder, "benchmark"), "place", "doc.text")
    return _without(rows, leaks.where("item_words >= 5"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    rows = numbered(docs)
    mixed = mix(rows.select("place", "doc.doc_id", "doc.text", "doc.source"), keep=("place",))
    taken = rows.join(mixed.where("times > 0").select("place", "times"), "place")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "times"))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files; returns where each document lies in them."""
    return jobs.tokenized(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` but the rejected ones; others stay, even if they share an id with one of those."""
    places = stored(rejected.select("place").distinct(), "rejected")
    return rows.join(places, "place", "left_anti").select("doc.*")


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; the result is that of the last."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
