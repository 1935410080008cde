"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  ``run`` writes what a stage returns to the shared
folder and reads it back for the next one, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import saved
from rivulet.llm.decontamination import remove_passages
from rivulet.llm.language import fit_language_model, identify_language
from rivulet.llm.packing import pack_documents
from rivulet.llm.personal_data import redact
from rivulet.llm.simhash import keep_one_of_each
from rivulet.llm.text import packed, unpacked


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, empty ones included."""
    model = fit_language_model(docs, F.lit(True))
    return unpacked(identify_language(packed(docs, "text"), model).filter("accepted"), docs, "text")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages of the ``benchmark`` table out of the texts."""
    return with_length(remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_length(redact(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining texts into token sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data redaction", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
