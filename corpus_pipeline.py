"""From raw documents to token blocks, stage by stage.

Each stage takes all documents that the one before kept and returns the
documents it keeps, with their columns unchanged; the last returns where each
document stands in the token file. The first adds ``row_key``, which all stages
go by. Between stages the documents are stored, so
a run that loses executors goes on from the last stored stage.

Every row is judged and taken by itself, also if it has no doc_id or shares it
with other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.decontamination import contamination
from plantlens.llm.language_tagger import UNKNOWN, languages
from plantlens.llm.near_duplicates import near_duplicates
from plantlens.llm.queries import tokenizer_file
from plantlens.llm.source_mix import mix_sources
from plantlens.llm.tables import documents, small_side, written
from plantlens.llm.token_blocks import read_token_blocks, write_token_blocks
from plantlens.llm.word_counts import with_word_counts
from plantlens.session import scratch_path


#: A number that only one row of the corpus has.
ROW = "row_key"

#: Rows whose doc_id can't be their key are numbered from here.
FIRST_FREE_KEY = 1 << 62


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a ``row_key`` for each row.

    A doc_id that no other row has is the key itself, so results don't depend
    on how the input is split. Rows without such a doc_id, or with one from
    ``FIRST_FREE_KEY`` up, are numbered from there.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    repeated = small_side(written(repeated.select("doc_id", F.lit(True).alias("_repeated")), "repeated-ids"))
    doc_id = F.col("doc_id").cast("long")
    key = F.when((doc_id < FIRST_FREE_KEY) & F.col("_repeated").isNull(), doc_id).otherwise(FIRST_FREE_KEY + F.monotonically_increasing_id())
    return written(docs.join(repeated, "doc_id", "left").select(*docs.columns, key.alias(ROW)), "keyed-documents")


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` as the operators read them, with the row's key for a doc_id."""
    return docs.withColumn("doc_id", F.col(ROW))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are the doc_id of ``rejected``."""
    rejected = written(rejected.select(F.col("doc_id").alias(ROW)), "rejected")
    return docs.join(small_side(rejected), ROW, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no learned language; a text may be in several, in any shares."""
    docs = _with_row_keys(docs)
    found = languages(_by_row(docs))
    return _without(docs, found.where(F.col("lang_pred") == UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(_by_row(docs)).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents made of benchmark passages to a twentieth or more."""
    return _without(docs, contamination(_by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, up to three times."""
    sized = with_word_counts(_by_row(docs), "doc_id", "source").withColumn("sources", F.array("source"))
    repeats = mix_sources(sized).where("repeats > 0").select(F.col("doc_id").alias(ROW), "repeats")
    taken = docs.join(small_side(written(repeats, "repeats")), ROW)
    return taken.withColumn("pass", F.explode(F.sequence(F.lit(1), "repeats"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all texts as token blocks; return each document's place in the file."""
    path = scratch_path(spark, "corpus-tokens")
    write_token_blocks(_by_row(docs), tokenizer_file("word_bpe_49k.json"), path)
    places = read_token_blocks(spark, path).withColumnRenamed("doc_id", ROW)
    return places.join(docs.select(ROW, "doc_id").distinct(), ROW).select("doc_id", "start", "n_tokens", "ids_crc32")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("token blocks", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``, each stored before the next begins."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
