"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame; ``run`` writes each result to the
shared folder as Parquet and reads it again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import bpe, language, line_dedup, queries, simhash
from tickflow.llm.tables import short_batches, table, written


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is known, with ``lang`` set to it; those without any letter go."""
    found = docs.withColumn("lang", language.predict(F.col("text"), queries.language_model(docs))["lang"])
    return found.where(F.col("lang") != language.UNKNOWN)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier line; those with nothing left go."""
    left = line_dedup.drop_repeated_lines(docs).where(F.trim(F.translate("text", "\n\r\t", "   ")) != "")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in the proportions of the training mixture; some come more than once."""
    return queries.mixture(docs).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = queries.tokenizer_file(queries.MULTI_RANKS)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    with short_batches(spark):
        # Written before they are decoded, so that no task needs a Python process for either at the same time.
        ids = written(bpe.encode(docs.withColumn("_digest", digest), ranks), "token-ids")
    same = F.sha2(bpe.decode(F.col("ids"), ranks), 256) == F.col("_digest")
    return ids.withColumn("round_trip", same).drop("_digest")


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_text),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
