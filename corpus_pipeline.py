"""From raw documents to training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the corpus tables. ``run`` applies them in order. Their
results are written as Parquet and read again, so no stage depends on executors
that are gone, and a failed run can go on after its last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import packing, privacy, quality, similar_sets, suffixes
from postlake.llm.queries import pseudonym_key, table, tokenizer_file
from postlake.session import job_folder


#: Bytes of a passage that may occur once only: about 50 short words.
PASSAGE_BYTES = 250


def with_text(docs: DataFrame, text: F.Column) -> DataFrame:
    """Documents with another text and, where they have that column, its length."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return quality.apply_quality_rules(docs, trusted).where("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    groups = similar_sets.group_similar(docs, job_folder(spark, "similar"))
    others = groups.where("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur in several places out of all texts."""
    cut = suffixes.remove_repeats(docs, job_folder(spark, "passages"), length=PASSAGE_BYTES)
    return with_text(cut, suffixes.as_text(F.col("kept"))).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return with_text(privacy.pseudonymise(docs, pseudonym_key(spark)), F.col("text")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining texts into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. Give the ``folder`` of a run
    that failed to go on from there; each attempt at a stage has its own table."""
    docs, folder = table(spark, sf_dir, "documents"), folder or job_folder(spark, "corpus")
    spark.createDataFrame([], "stage int, path string").write.mode("ignore").parquet(f"{folder}/finished")
    finished = {row["stage"]: row["path"] for row in spark.read.parquet(f"{folder}/finished").collect()}
    for k, (_, stage) in enumerate(STAGES):
        if k not in finished:
            finished[k] = f"{folder}/{k}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(finished[k])
            spark.createDataFrame([(k, finished[k])], "stage int, path string").coalesce(1).write.mode("append").parquet(f"{folder}/finished")
        docs = spark.read.parquet(finished[k])
    return docs
