"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and writes Parquet to the cluster's shared directory,
so losing an executor only recomputes part of one stage. Run it as a script to save the result::

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage requires only ``doc_id`` and ``text``, never truncates long input texts and returns no rows
for an empty table. All stages but the last preserve extra columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm import (
    decontamination,
    near_duplicates,
    packing,
    repeated_phrases,
    toxicity,
)
from awardlens.llm.frames import SMALL_BATCH_CONF, nest_row, restoring, unnest_row
from awardlens.llm.queries import TRAINING_TOKENIZER, read_table
from awardlens.schema import missing_columns
from awardlens.session import build_session
from awardlens.sources.scratch import new_scratch_path, scope

# Shorter word sequences repeat naturally in ordinary text: set phrases, licence lines, quotations.
PASSAGE_WORDS = 50
# By the last stage the executor JVMs have grown to their full size, which leaves less memory for the tokenizer.
WORD_CACHE_SIZE = 200_000


def _use_small_batches(spark: SparkSession) -> None:
    """Apply small-batch configs unless already set. They must stay in effect until the stage's output is written."""
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Without toxic labels, keep all rows.

    Classification uses only the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    _use_small_batches(spark)
    model = toxicity.train_from_labels(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity. Rows with no words or no id are kept.

    Each group keeps the row with the smallest id, with ties broken by text sort order.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate occurrences of long passages and update ``n_chars`` if present.

    The first occurrence, ordered by id and then position, is kept, including among duplicate rows.
    A document is dropped if all its words are removed. Those with no words to begin with, or null text, are kept.
    """
    _use_small_batches(spark)
    deduped_df = repeated_phrases.remove_repeated_phrases(
        nest_row(docs, "doc_id", "text"), PASSAGE_WORDS
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    column_updates = {} if missing_columns(docs, ["n_chars"]) else {"n_chars": n_chars}
    return unnest_row(
        deduped_df.filter(is_unchanged | (F.col("n_removed") < F.col("n_words"))),
        text=F.col("text"),
        **column_updates,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``, duplicates included. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including duplicates, into 2,048-token sequences.

    A null or empty text yields only the EOS token. Extra columns are dropped.
    """
    _use_small_batches(spark)
    return packing.pack_documents(
        docs, TRAINING_TOKENIZER, remembered_words=WORD_CACHE_SIZE
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scope(), restoring(spark, SMALL_BATCH_CONF):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    with scope():
        run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
