"""Jobs over whole tables: each reads its table from a folder and applies one operator.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding) as Parquet.  Tokenizer files are read from ``tokenizers``, by
default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import alignment, bpe, hard_negatives, html_text, language, licenses, line_dedup, mixing, quality, simhash, sketches, token_counts, top_k
from tickflow.llm.tables import table

MULTI_RANKS, ENGLISH_TOKENIZER, PIECES = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
CONTEXT_TOKENS = 1_024
GOOD_QUALITY = 0.7
#: The training mixture: two parts curated sources to one part crawl, and more of the smaller languages than they have.
MIXTURE = {"domain": {"crawl": 1.0, "curated": 2.0}, "lang": {"en": 3.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line, and how many went."""
    return line_dedup.drop_repeated_lines(table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = table(spark, tables, "pages")
    found = pages.select("page_id", "url", html_text.main_text(F.col("html"), html_text.learn_weights(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def encoded_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, as digests, and the digest of the text they decode to."""
    ranks = tokenizer_file(MULTI_RANKS, tokenizers)
    ids = bpe.encode(table(spark, tables, "documents").select("doc_id", "text"), ranks)
    return ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(bpe.little_endian(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    text = F.coalesce("text", F.lit(""))
    count = token_counts.token_count(F.col("text"), tokenizer_file(ENGLISH_TOKENIZER, tokenizers).decode())
    counted = table(spark, tables, "documents").select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names."""
    found = table(spark, tables, "documents").select("doc_id", licenses.scan_licenses(F.col("text")).alias("s"))
    places, detections = F.col("s.places"), F.col("s.detections")
    base = F.transform(places, lambda p: p["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    surest = F.coalesce(F.array_max(F.transform(detections, lambda d: d["score"])), F.lit(0.0))
    return found.select(
        "doc_id",
        F.col("s.n_words").alias("n_words"),
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["word"])).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform(detections, lambda d: d["label"]))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(surest).alias("score"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are."""
    compared = sketches.compare_with_edit(table(spark, tables, "documents").select("doc_id", "text"))
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    return compared.select("doc_id", n_chars.alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def mixture(docs: DataFrame) -> DataFrame:
    """``docs`` by the weights of the training mixture; a source is crawl or curated by its name."""
    levels = {"domain": F.when(F.col("source") == "src0", "crawl").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels, MIXTURE)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The training mixture: documents, some in several epochs, so that sources meet their target weights."""
    return mixture(table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, tables, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every fiftieth vector, the 5 others with the highest inner product."""
    vectors = top_k.usable_vectors(table(spark, tables, "embeddings"))
    return top_k.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Learned from labelled documents, less a fifth by a checksum of the id, which measures accuracy."""
    return language.fit(*language.sample(docs.where(~_held_out())))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model learned from four fifths of the labelled ones."""
    docs = table(spark, tables, "documents")
    found = docs.select("doc_id", _held_out().alias("held_out"), language.predict(F.col("text"), language_model(docs)).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, by a model learned from three quarters of the labelled ones."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = quality.fit(*quality.sample(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def aligned_tokenizers(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how well that fits the whole corpus."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    aligned = alignment.align(docs, tokenizer_file(ENGLISH_TOKENIZER, tokenizers).decode(), tokenizer_file(PIECES, tokenizers))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh row counts as labelled wrong, by the next label of ten."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.labelled_vectors(table(spark, tables, "embeddings"), label)
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
