"""The operators applied to a folder of tables: ``f(spark, folder) -> DataFrame``, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import language_model, lines, near, packing, pages, periods, quality, search, secrets, substrings, token_files
from framewise.llm.sqltools import words
from framewise.session import checkpoint_root, work_dir

HELD_OUT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the groups of lines that an earlier document has."""
    return lines.remove_repeated_chunks(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, by patterns and by character models."""
    docs = secrets.find_patterns(table(spark, folder, "documents").select("doc_id", "text"))
    found = secrets.find_secrets(docs, secrets.fit(secrets.labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind, *_ in secrets.PATTERNS],
        F.sha2(secrets.listed(F.col("found")), 256).alias("base_sha256"),
        secrets.listed(F.sort_array(F.concat("found", "added"))).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is a multiple of 50."""
    return search.best_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when all are packed into training sequences; a document counts its words and an end mark."""
    docs = table(spark, folder, "documents").select("doc_id", (F.size(words(F.col("text"))) + 1).alias("n_tokens"))
    checkpoint_root(spark)
    docs = docs.checkpoint()  # texts are read once, their sizes several times
    return packing.pack_documents(docs, "n_tokens")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that an earlier one has, and a digest of the others."""
    kept = substrings.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability by models of the documents that aren't held out, about one in seven."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    scored = language_model.score_texts(table(spark, folder, "documents").select("doc_id", "text"), fold != HELD_OUT)
    return scored.select("doc_id", (fold == HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near.near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))


def token_table(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and store all documents, then give each one's place and checksum as read back.

    ``tokenizer``: a file of the tokenizers library; by default one in the folder that TOKENIZER_DIR names.
    """
    path = work_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_files.read_tokens(spark, path).withColumnRenamed("key", "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether it passes the quality rules."""
    checkpoint_root(spark)
    measured = quality.measure(table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).drop("text").checkpoint()
    return quality.judge(measured).drop("lang", "source")


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: their number, the longest one, and digests of all runs and of the text without repeats."""
    found = periods.collapse_runs(docs.select("doc_id", "text"))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length = -F.col("best.shorter")
    return found.withColumn("best", best).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), length.alias("length"),
        F.col("best.period").alias("period"), F.floor(1000 * length / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
