"""From crawled documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table. The result is
written as Parquet and read again as the next stage's documents, so a stage can
be repeated without those before it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.mixing import mix_documents
from fareflow.llm.ngram_join import similar_documents
from fareflow.llm.packing import pack_documents
from fareflow.llm.queries import toxicity_model, word_tokenizer
from fareflow.llm.secrets import mask_secrets
from fareflow.llm.toxicity import score_documents
from fareflow.storage import cut_lineage, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the classifier scores 0.3 or more."""
    model = toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    # As one column, so that a column of documents may have any name.
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    return score_documents(rows, model).where("score < 0.3").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones, that with the smallest id.

    Rows are told apart by id and text, so an id may repeat. Texts without
    words are similar to none and all stay."""
    row = F.xxhash64("doc_id", "text")
    groups = cut_lineage(similar_documents(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0").groupBy(F.col("doc_id").alias("row"), "component_id").agg(F.count(F.lit(1)).alias("n")))
    ids = docs.select(row.alias("row"), "doc_id").distinct()
    first = groups.join(ids, "row").groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    marked = cut_lineage(groups.join(first, "component_id").select("row", (F.col("row") == F.col("first")).alias("kept"), "n").where("not kept or n > 1"))
    keyed = docs.select(row.alias("row"), F.struct(*docs.columns).alias("document"))
    single = keyed.join(marked, "row", "left_anti")
    repeated = marked.where("kept").select("row")
    if repeated.isEmpty():
        return single.select("document.*")
    return single.union(keyed.join(repeated, "row", "left_semi").select(*single.columns).dropDuplicates(["row"])).select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents until sources have their weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs token ids into sequences of 4096."""
    return pack_documents(docs, word_tokenizer(), keep_ids=True)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of similar documents", keep_one_of_similar),
    ("hide secrets", hide_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    folder = run_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
