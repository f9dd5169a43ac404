"""Every corpus operator bound to a folder of Parquet tables.

Each function takes a session and the folder. Tokenizer files are looked up in
the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import toxicity
from fareflow.llm.byte_bpe import encode_documents
from fareflow.llm.mixing import mixing_schedule, word_count
from fareflow.llm.near_vectors import near_duplicate_vectors
from fareflow.llm.ngram_join import similar_documents
from fareflow.llm.packing import pack_documents
from fareflow.llm.phrases import collocations
from fareflow.llm.secrets import scan_secrets
from fareflow.llm.training_order import read_training_order, write_training_order
from fareflow.llm.vector_search import top_inner_products
from fareflow.llm.whitening import whiten
from fareflow.storage import cut_lineage, run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within a label."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as shards in training order and reads them back:
    slot, tokens that aren't end marks, and a checksum of the ids."""
    shards = run_folder(spark, "training-order")
    write_training_order(_table(spark, folder, "documents").select("text"), shards, word_tokenizer())
    ids = read_training_order(spark, shards)
    return ids.select("slot", (F.octet_length("ids") / 2).cast("int").alias("length"), F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: F.Column) -> F.Column:
    """A quarter of all documents, by a checksum of the id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learns from the labelled documents that aren't held out."""
    own = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.train(docs.select("doc_id", "text").join(own, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the held-out ones marked."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, toxicity_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Possible secrets in all documents, with a verdict on each."""
    return scan_secrets(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), word_tokenizer())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their shingles."""
    return similar_documents(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, in
    mixing order."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    schedule = mixing_schedule(cut_lineage(docs)).orderBy("finish", "doc_id")
    return schedule.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "finish")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight strongest components, whitened."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's byte-level tokens, and of what they decode to."""
    return encode_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
