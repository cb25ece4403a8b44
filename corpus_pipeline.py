"""Prepare a text corpus for training: from raw documents to token ids in five stages.

``run`` applies the stages to ``<folder>/documents.parquet`` one after another. Each stage's
result is written to the shared checkpoint folder and read again by the next one, so a lost executor
repeats one stage at most. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import tokens
from tradeflow.llm.decontamination import find_benchmark_items
from tradeflow.llm.language import UNDETERMINED, fit_language_model, predict_language
from tradeflow.llm.line_dedup import drop_repeated_lines
from tradeflow.llm.near_duplicates import near_duplicate_groups
from tradeflow.session import new_run_dir
from tradeflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language; the others get the predicted one.

    Documents of which none has a language to learn from all stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = predict_language(docs, model)
    return (found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing else is left."""
    cleaned = drop_repeated_lines(docs).where(F.trim("text", F.lit(" \t\n\x0b\x0c\r")) != "")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles agree by 0.8 or more."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with their number."""
    ids = tokens.encode(spark, F.col("text"), tokens.tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines_seen_before),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
