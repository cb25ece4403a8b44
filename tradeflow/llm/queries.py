"""The text operators applied to the corpus tables under one folder.

Every function takes a session and the folder that holds ``documents.parquet``
and ``pages.parquet``, works on all rows and whole texts, and returns one row
per document or page unless it says otherwise.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import tokens
from tradeflow.llm.decontamination import find_benchmark_items
from tradeflow.llm.jaccard_join import similar_groups
from tradeflow.llm.language import fit_language_model, predict_language
from tradeflow.llm.line_dedup import drop_repeated_lines
from tradeflow.llm.main_text import fit_main_text_model, main_text
from tradeflow.llm.manifest import folded, prove_rows, row_digest
from tradeflow.llm.near_duplicates import near_duplicate_groups
from tradeflow.llm.resampling import resample
from tradeflow.llm.search import build_index, search
from tradeflow.llm.url_filter import judge_urls
from tradeflow.sources.tables import read_table

#: Site rules of the corpus: whole top-level domains and sections, and exceptions from them.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    tokenizer = tokens.tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", tokens.encode(spark, F.col("text"), tokenizer).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(tokens.decode(spark, F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether it is longer than a model's context of ``limit`` tokens."""
    tokenizer = tokens.tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens.count_tokens(spark, F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_documents(spark: SparkSession, root: str, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Groups of near-copies among all documents, and which one of each group to keep."""
    return near_duplicate_groups(read_table(spark, root, "documents"), shingle_words, percent)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document has; digest of what stays."""
    cleaned = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with how closely they match it; one row a pair."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to crawl or drop by their URL alone."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page without what surrounds it."""
    pages = read_table(spark, root, "pages")
    model = fit_main_text_model(pages)
    return (pages.select("page_id", "url", main_text(spark, F.col("html"), model).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def similar_documents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The best matches in the whole corpus for each document whose id is divisible by 50.

    The document's whole text is the query; the document itself is among the results.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    queries = docs.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id")
    return search(build_index(docs), queries, k)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn at random in favour of those that resemble the benchmark texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the manifest of the table, and whether its proof tells a changed text.

    One document in three is checked with its text in lower case; only where that changes nothing
    does its proof still lead to the root.
    """
    docs = read_table(spark, root, "documents")
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "lang", row_digest(*fields, "text").alias("leaf"),
                         F.when(changed, row_digest(*fields, lower)).alias("changed_leaf"))
    siblings = F.aggregate("proof", F.lit(""), lambda found, level: F.concat(found, level["before"], level["after"]))
    found = folded(F.coalesce("changed_leaf", "leaf"), F.col("proof"))
    return (prove_rows(leaves, "leaf", "lang", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), found.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def similar_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles, by an exact join of all sets."""
    return similar_groups(read_table(spark, root, "documents"))
