"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns the written token files' documents. A
stage's result is written before the next one starts, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgrid.llm.decontamination import decontaminated
from skillgrid.llm.mixing import mixed_documents
from skillgrid.llm.near_duplicates import without_near_duplicates
from skillgrid.llm.token_files import token_files
from skillgrid.llm.toxicity import without_toxic
from skillgrid.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the `labels` table, does not reject."""
    return without_toxic(docs, spark.read.parquet(f"{tables}/documents.parquet"),
                         spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80% alike)."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any item of the `benchmark` table."""
    return decontaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents, drawn so that each source has its target share of words."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token files of the mix, and what each document has in them."""
    return token_files(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the `documents` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
