"""The text operators as jobs over a folder of tables, each taking (spark, folder).

Every job reads <folder>/documents.parquet, or embeddings.parquet, applies one
operator to the whole table and returns a short digest of what it made: sizes,
checksums, scores and groups instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder, shared_root
from . import personal_data, secret_scan
from .fill_in_middle import infilled, restored
from .mixing import mix
from .packing import pack
from .quality import with_quality
from .repeated_passages import without_repeats
from .resampling import importance_ranks
from .samples import held_out
from .sharding import shuffle_into_shards
from .simhash import near_duplicates
from .toxicity import with_toxicity
from .vector_duplicates import near_duplicate_vectors
from .vector_search import nearest


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder; also sees to it that the session has a shared folder for checkpoints."""
    shared_root(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary() -> str:
    """The byte-level BPE tokenizer's file, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack(read(spark, folder, "documents"), vocabulary()).withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in 16 randomly ordered shards of equal row counts."""
    sharded = shuffle_into_shards(read(spark, folder, "documents"), job_folder(spark, "shards"))
    return sharded.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def decided(score: Column, least: float) -> list[Column]:
    """The columns of a classifier's digest."""
    return [F.col("doc_id"), held_out().alias("held_out"), score.alias("score"), (score >= least).cast("int").alias("predicted")]


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; good from 0.3 on."""
    scored = with_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.select("doc_id", "quality").select(*decided(F.col("quality"), 0.3))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; toxic from 0.5 on."""
    scored = with_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.select("doc_id", "toxicity.score").select(*decided(F.col("score"), 0.5))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0")).select(F.col("query_id"), "rank", "vec_id", "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document's three-word shingles, and its group of documents within three bits."""
    found = near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once all passages of 50 bytes that earlier documents have are gone."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def span_digest(found: DataFrame, column: str, kinds: tuple[str, ...]) -> DataFrame:
    """Number of spans of each kind that fixed patterns found, a checksum of these, and the list of all spans."""
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    fixed = F.filter(column, lambda s: s["pattern"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(column).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the personal data in each document."""
    found = personal_data.with_personal_data(read(spark, folder, "documents")).select("doc_id", "personal_data")
    return span_digest(found, "personal_data", personal_data.KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = secret_scan.with_secrets(read(spark, folder, "documents")).select("doc_id", "secrets")
    return span_digest(found, "secrets", secret_scan.KINDS)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark's texts, and the twentieth of all documents drawn by that."""
    return importance_ranks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for filling in the middle, with checksums of the result and of the text restored from it."""
    found = infilled(read(spark, folder, "documents")).select("doc_id", "infilled.*")
    checksum = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        checksum(F.col("text")).alias("output_sha256"), checksum(restored(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each vector at a cosine of 0.95 or more, and its group."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), threshold=0.95)
