"""Corpus jobs: each reads tables of a folder and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import archives, bpe, credentials, licences, mixing, neighbours, packing, privacy, quality, similar_sets, suffixes, whitening
from postlake.operators.ranking import group_rank
from postlake.session import job_folder

#: Weights of sources in code-point order, repeated for as many as there are.
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in spark.postlake.pseudonymKey. Without one, a random key is
    drawn for the session: pseudonyms can't be traced back, but the next session
    gives others."""
    setting = "spark.postlake.pseudonymKey"
    if not spark.conf.get(setting, ""):
        spark.conf.set(setting, secrets.token_hex(32))
    return spark.conf.get(setting)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of byte-level BPE ids, with digests of the ids
    and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.apply_quality_rules(docs, trusted).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048
    tokens, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and their places."""
    found = credentials.scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "checked")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return privacy.pseudonymise(docs, pseudonym_key(spark))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as a deduplicated web archive, read it back, and return
    each page's record."""
    pages = table(spark, folder, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = job_folder(spark, "page-archive")
    archives.write_archive(archives.resolve_revisits(records), path, date="1970-01-01T00:00:00Z")
    found = archives.resolved_lengths(archives.read_archive(spark, path))
    return found.withColumnRenamed("record_id", "page_id")


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more
    that occur twice, as text and as a digest of the remaining bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    cut = suffixes.remove_repeats(docs, job_folder(spark, "passages"))
    return cut.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), suffixes.as_text(F.col("kept")).alias("text")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of similar documents."""
    return similar_sets.group_similar(table(spark, folder, "documents"), job_folder(spark, "similar"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, job_folder(spark, "neighbours"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.scan_licences(table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with
    sources weighted in turn."""
    docs = table(spark, folder, "documents")
    ranked = group_rank(docs.select("source").distinct(), [], [F.asc_nulls_last("source")])
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.pmod(F.col("rank") - 1, F.lit(len(SOURCE_WEIGHTS))))
    return mixing.mix_sources(docs, ranked.select("source", weight.alias("weight")), job_folder(spark, "mix"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    found = whitening.whiten(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
