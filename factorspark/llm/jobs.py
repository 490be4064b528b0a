"""Jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorspark.llm import ann, bpe, main_text, mixing, neardup, ngram, passages, toxicity, url_filter, vector_groups


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, in training order."""
    return mixing.in_training_order(mixing.mix_documents(table(spark, folder, "documents")))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's address, by written rules and mined associations."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoded text."""
    return bpe.encode_and_decode(table(spark, folder, "documents"), bpe.read_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def id_fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, held_out = table(spark, folder, "documents"), id_fold("doc_id", 3) == 1
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return neardup.near_duplicates(table(spark, folder, "documents"), size=3, least=0.85)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat an earlier one's, and a digest of the words left."""
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return passages.cut_repeats(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256")
    )


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every text under a model counted from four fifths of the documents."""
    docs, held_out = table(spark, folder, "documents"), id_fold("doc_id", 5) == 1
    model = ngram.train(docs.where(~held_out))
    return ngram.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score", "perplexity",
    )


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    rows = table(spark, folder, "embeddings")
    return ann.nearest(rows, rows.where("vec_id % 100 = 0"))


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with equal label and a cosine of 0.98 or more."""
    return vector_groups.group_vectors(table(spark, folder, "embeddings"))
