"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table of a folder. Each stage
is written as Parquet below the session's checkpoint folder and read again by the next one, so a
lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.llm import decontamination, near_duplicates, quality_rules, source_mix, token_files
from salesflow.llm.queries import default_tokenizer
from salesflow.sources.scratch import new_folder
from salesflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules for prose."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return source_mix.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the documents, described as read back from them."""
    path = new_folder(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, default_tokenizer())
    return token_files.scan_documents(spark, path).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = new_folder(spark, "corpus-stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
