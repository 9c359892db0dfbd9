"""Corpus jobs over a folder of tables, each as a function of (spark, root).

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names on the driver and travel to the executors with the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.chat_windows import chat_windows, read_chat_windows
from plantlens.llm.decontamination import contamination
from plantlens.llm.language_tagger import languages
from plantlens.llm.license_scan import license_scan
from plantlens.llm.near_duplicates import near_duplicates
from plantlens.llm.ngram_join import ngram_links
from plantlens.llm.quality_model import quality_scores
from plantlens.llm.repetition import text_repetition
from plantlens.llm.source_mix import mix_sources
from plantlens.llm.tables import documents, written
from plantlens.llm.token_alignment import align_tokens
from plantlens.llm.token_blocks import read_token_blocks, write_token_blocks
from plantlens.llm.token_counts import token_counts
from plantlens.llm.whitening import whitened_embeddings
from plantlens.llm.word_counts import with_word_counts
from plantlens.session import scratch_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return text_repetition(documents(spark, root))


def document_token_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and check sum in a token file written and read back."""
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(documents(spark, root), tokenizer_file("word_bpe_49k.json"), path)
    return read_token_blocks(spark, path)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, root))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan(documents(spark, root))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the stored training windows of each conversation hold, as digests.

    Writes the windows and reads them back: conv_id, n_turns, turns_sha256 (of
    each turn's role and text, both followed by a line feed), loss_chars and
    loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    stored = read_chat_windows(written(chat_windows(turns), "chat-windows"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return stored.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("targets").cast("long").alias("loss_chars"),
        F.sha2("targets", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(documents(spark, root), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score of every document."""
    return quality_scores(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document; the items found are counted and digested."""
    found = contamination(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return languages(documents(spark, root)).drop("shares")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of all sources at weights 5, 2, 1 takes."""
    docs = with_word_counts(documents(spark, root), "doc_id", "source").withColumn("sources", F.array("source"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The whitened principal components of every embedding; a deviation beyond 64 bits is null."""
    found = whitened_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers lie over every document."""
    return align_tokens(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def document_ngram_links(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document by shared five-word n-grams."""
    return ngram_links(documents(spark, root))
