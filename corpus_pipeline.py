"""Turn a collection of documents into tokens to train a language model on.

Each stage works on what the one before it kept.  Run it with

    run(spark, folder)

where ``folder`` holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorspark.llm.bpe import encode_and_decode, read_vocabulary
from factorspark.llm.jobs import table
from factorspark.llm.mixing import mixed_documents
from factorspark.llm.neardup import near_duplicates
from factorspark.llm.passages import cut_repeats
from factorspark.llm.storage import stored
from factorspark.llm.toxicity import learn_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the labels' model finds toxic."""
    return without_toxic(docs, learn_toxicity(docs, table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies.

    Documents without an id are in no group and stay.  Of rows that agree in id
    and text one stays; different texts that share an id stay or go together.
    """
    named = docs.where("doc_id is not null")
    gone = near_duplicates(named).where("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti").dropDuplicates(["doc_id", "text"])


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has too; n_chars follows the text."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut_repeats(docs).select(*[own.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for, in training order."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text of the mix, and what they decode to."""
    return encode_and_decode(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_passages),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
