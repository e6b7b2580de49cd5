"""Corpus preparation over the tables of one folder, one function per job.

``documents`` holds doc_id, text, lang and source; ``benchmark`` item_id and text; ``labels``
doc_id and quality (0 or 1); ``conversations`` conv_id, turn, role and text. Every job runs over
its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    neighbour_votes,
    part_codes,
    perspectives,
    prefix_trie,
    quality_rules,
    repeated_passages,
    source_mix,
    token_files,
    vector_links,
)
from salesflow.sources.scratch import new_folder
from salesflow.sources.tables import read_table

HOLD_OUT = 5
GOOD = 0.3


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the prose policy for every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return quality_rules.apply_policy(ledger, quality_rules.PROSE)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages that earlier ones have."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    sizes = F.transform("removed", lambda run: F.get(run, F.lit(1)) - F.get(run, F.lit(0)))
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether it is contaminated."""
    found = decontamination.find_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.size("hit_words"), F.col("n_words")).alias("contaminated"),
    )


def default_tokenizer() -> str:
    """The lower-casing word BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents to token files and describe each one as read back from them."""
    path = new_folder(spark, "token-files")
    documents = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(documents, path, tokenizer or default_tokenizer())
    return token_files.scan_documents(spark, path).withColumnRenamed("key", "doc_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is good, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = neighbour_votes.score_quality(
        read_table(spark, tables_dir, "documents"),
        labels.select("doc_id", F.col("quality").alias("label")),
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once from the side of each participant."""
    return perspectives.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def similar_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.drop_similar_lines(read_table(spark, tables_dir, "documents"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as one codebook index per part, with what that loses of it."""
    coded, books = part_codes.encode_vectors(read_table(spark, tables_dir, "embeddings"))
    return part_codes.with_label_errors(coded).select(
        F.col("key").alias("vec_id"),
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(part_codes.codebook_digest(books)).alias("codebooks_sha256"),
    )


def opening_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """How the conversations share their openings, one row per distinct opening."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    digests = prefix_trie.end_digests(ends)
    return nodes.join(digests, ["depth", "x", "y"], "left").select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many others every embedding nearly equals, and the group that it belongs to."""
    found = vector_links.link_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(
        F.col("key").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("key").eqNullSafe(F.col("component")).alias("kept"),
    )
