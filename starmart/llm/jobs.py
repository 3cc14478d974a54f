"""Ready-to-run corpus jobs over a folder of Parquet tables: documents, labels, pages, benchmark, embeddings.

Each takes (session, folder), works on its whole tables and returns a
DataFrame.  Tokenizer files are looked for in the folder that the environment
variable TOKENIZER_DIR names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.calibration import remainder
from starmart.llm.contamination import contaminated
from starmart.llm.language_model import text_scores
from starmart.llm.mixing import mix
from starmart.llm.packing import packed, token_pieces
from starmart.llm.pages import with_main_text
from starmart.llm.phrases import collocations
from starmart.llm.quality import quality_scores
from starmart.llm.sequences import read_documents, write_sequences
from starmart.llm.simhash import near_duplicate_groups
from starmart.llm.storage import new_folder
from starmart.llm.tokens import with_token_counts
from starmart.llm.toxicity import toxicity_scores
from starmart.llm.vectors import nearest_neighbours

END_ID = 1  # ends each document in token files
PACKED_END_ID = 0  # ends each document in packed sequences
TOKEN_LIMIT = 2048  # tokens of a training sequence
KEEP_QUALITY = 0.7  # documents are kept from this chance of good quality on
TOXIC = 0.3  # documents are rejected from this chance of being toxic on


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _judged(docs: DataFrame, labels: DataFrame, scores, threshold: float) -> DataFrame:
    """Scores of all documents by labels outside the fold that is held out to judge them."""
    in_training = F.coalesce(remainder("doc_id", 4) != 2, F.lit(False))
    scored = scores(docs.select("doc_id", "text"), labels.where(in_training))
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, and whether that is enough to keep it."""
    return _judged(read(spark, folder, "documents"), read(spark, folder, "labels"), quality_scores, KEEP_QUALITY)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, and whether that is enough to reject it."""
    return _judged(read(spark, folder, "documents"), read(spark, folder, "labels"), toxicity_scores, TOXIC)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weights 1, 2, 3 takes from each document."""
    mixed = mix(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all texts under a hidden Markov model, beside those of single words."""
    return text_scores(read(spark, folder, "documents"), held_out=remainder("doc_id", 7) == 2)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed one training sequence."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    counted = with_token_counts(docs, tokenizer_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences, read the files back and describe each document in them."""
    return tokenized(spark, read(spark, folder, "documents"))


def tokenized(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents as token sequences; returns where each lies in the files and a checksum of its ids."""
    files = write_sequences(docs, new_folder(spark, "sequences"), tokenizer_file(), END_ID, TOKEN_LIMIT)
    return read_documents(files, docs.schema["doc_id"].dataType.simpleString()).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = with_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that give away a benchmark item, with the item and how much of it they hold."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by inner product."""
    return nearest_neighbours(read(spark, folder, "embeddings"), is_query=F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates that it belongs to."""
    return near_duplicate_groups(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in as few full training sequences as can be found."""
    return packed(token_pieces(read(spark, folder, "documents"), tokenizer_file(), PACKED_END_ID, TOKEN_LIMIT), TOKEN_LIMIT)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations(read(spark, folder, "documents"))
