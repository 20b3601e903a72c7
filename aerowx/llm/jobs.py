"""The operators applied to the tables of a folder, as ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm import (
    decontamination,
    html_text,
    language_id,
    line_dedup,
    quality,
    quality_rules,
    sentencepiece_codec,
    simhash,
    url_rules,
)
from aerowx.sources.tables import read_table

#: A document scored at least this is of good quality.
GOOD = 0.7
#: Sites that are allowed or blocked whatever their URLs say otherwise.
SITE_RULES = [
    url_rules.site_rule("com", "/", url_rules.ALLOW),
    url_rules.site_rule("example.com", "/en/", url_rules.BLOCK),
    url_rules.site_rule("www.example.com", "/en/", url_rules.ALLOW),
    url_rules.site_rule("net", "/es/", url_rules.BLOCK),
    url_rules.site_rule("net", "/fr/", url_rules.BLOCK),
]


def vocabulary_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _held_out() -> Column:
    """Documents kept from training, a quarter of them, chosen by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def scored_documents(spark: SparkSession, tables_dir: str, documents: DataFrame) -> DataFrame:
    """``documents`` with a quality ``score`` learned from the folder's labels."""
    labels = (
        read_table(spark, tables_dir, "labels")
        .where(~_held_out() & F.col("quality").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(quality.TRAINING_ROWS)
    )
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.score(documents, quality.fit(texts.join(F.broadcast(labels), "doc_id")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scored_documents(spark, tables_dir, documents).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, reach=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document's text, learned from the documents that name theirs."""
    documents = read_table(spark, tables_dir, "documents")
    model = language_id.fit(documents.where(~_held_out()).select("text", "lang"))
    return language_id.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the site rules or else by unwanted phrases."""
    rules = SITE_RULES + [url_rules.phrase_rule(p) for p in url_rules.UNWANTED]
    return url_rules.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they read back as its text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_verify(documents, model_file or vocabulary_file())


def encode_and_verify(documents: DataFrame, model_file: str) -> DataFrame:
    """Replace ``text`` by its piece ids, their number and whether decoding them gives it back."""
    encoded = sentencepiece_codec.encode(documents, model_file)
    return sentencepiece_codec.decode(encoded, model_file).select(
        *(c for c in documents.columns if c not in ("text", "ids", "n_ids", "exact")),
        "ids",
        F.size("ids").alias("n_ids"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("exact"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand in an earlier one, exactly or nearly."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select(
        "doc_id", "text", "removed_lines", F.size("removed_lines").alias("n_removed")
    )


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether the latest policy keeps it."""
    judged = quality_rules.ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(quality_rules.POLICIES[1]).alias("base_failed"),
        (~quality_rules.fails(quality_rules.POLICIES[quality_rules.LATEST])).alias("kept"), "failed",
    )
