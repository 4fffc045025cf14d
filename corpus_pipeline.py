"""From raw documents to packed training sequences.

The stages run one after the other, each on all that the one before it kept:
toxic documents go, one document of each group of near duplicates stays, personal
data is replaced by its kind, sources are mixed to their weights, and the
tokenized documents are packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.jobs import read, vocabulary
from starledger.llm.mixing import mix
from starledger.llm.packing import pack
from starledger.llm.personal_data import without_personal_data
from starledger.llm.simhash import drop_near_duplicates
from starledger.llm.toxicity import with_toxicity
from starledger.session import job_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """The documents with their columns of these names renamed, and the columns that turn them back into what they were."""
    aside = {c: f"document's {c}" for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(aside), [F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity is below one half; columns as they were."""
    docs, columns = set_aside(docs, "toxicity")
    return with_toxicity(docs, read(spark, sf_dir, "labels")).where("toxicity.score < 0.5").select(columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind; n_chars follows."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, as often as it takes them."""
    docs, columns = set_aside(docs, "size", "source_size", "target", "repeats")
    copies = F.explode(F.array_repeat(F.lit(1), F.col("repeats"))).alias("mixed copy")
    return mix(docs).select("*", copies).select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokenized pieces of all documents with their places in sequences of 1024 tokens."""
    return pack(docs, vocabulary())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("personal data", redact),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is a table that the next one reads."""
    docs, folder = read(spark, sf_dir, "documents"), job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
