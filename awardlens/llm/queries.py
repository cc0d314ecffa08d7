"""Queries that run each operator on a full table in a data directory and select columns that are easy to audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm import (
    decontamination,
    line_frequency,
    near_duplicates,
    packing,
    repeated_phrases,
    spelling_variants,
    text_stats,
    token_files,
    toxicity,
    warc,
)
from awardlens.llm.bpe import coding
from awardlens.llm.frames import WHITESPACE_PATTERN, text_or_empty
from awardlens.llm.html import main_text
from awardlens.llm.merkle import manifest
from awardlens.sources.scratch import new_scratch_path

STORAGE_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: ``documents``, ``pages``, ``benchmark``, ``labels`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rans_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as rANS-encoded token ids, read it back and return one row per document."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, STORAGE_TOKENIZER
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to seekable WARC bundles, read them back and return one row per record."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archive(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier, and return word counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = repeated_phrases.remove_repeated_phrases(docs)
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), TRAINING_TOKENIZER
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they pass the basic quality rules and are not mostly host boilerplate."""
    docs = text_stats.add_text_stats(read_table(spark, data_dir, "documents"))
    return line_frequency.remove_frequent_lines(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
        "removed_chars",
        F.sha2(text_or_empty(), 256).alias("cleaned_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, similarity and matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "similarity", "item_ids"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their four-word shingles, keeping the first in each group."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a quarter of the documents and labels held out, then score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.add_toxicity_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding navigation, ads and comments."""
    extracted = main_text.with_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with BPE, and return digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = coding.with_token_ids(docs, TRAINING_TOKENIZER).drop("text")
    return coding.with_decoded_text(encoded, TRAINING_TOKENIZER).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def variant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's longer words, mapping likely misspellings to a much more frequent spelling."""
    docs = read_table(spark, data_dir, "documents")
    return spelling_variants.group_variants(
        spelling_variants.extract_word_occurrences(docs)
    )


def audit_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Write the corpus manifest and verify each document in ``copy`` against it."""
    corpus_manifest = manifest.write_manifest(
        docs, new_scratch_path(docs.sparkSession, "manifest")
    )
    proof = manifest.proof_digest("proof").alias("proof_sha256")
    return manifest.verify(copy, corpus_manifest).select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )
