"""Remove boilerplate lines repeated across a host's documents, such as menus, footers, notices and licences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlens.functions.binding import let
from awardlens.llm.frames import (
    nest_row,
    short_lived_shuffles,
    unnest_row,
    text_or_empty,
)
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources.scratch import stash

MAX_DOCUMENTS = 5
MAX_SHARE = 0.005
MIN_KEPT_SHARE = 0.5

_DOCUMENT_KEY_COLUMNS = ["id_key", "text_key"]


def line_key(line: Column) -> Column:
    """Hash a line after normalizing case, whitespace and numbers. Return null for a blank line."""
    normalized = F.trim(
        F.regexp_replace(
            F.lower(line), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return let(
        normalized,
        lambda text: F.when(
            text != "", F.xxhash64(F.regexp_replace(text, "[0-9]+", "0"))
        ),
    )


def remove_frequent_lines(
    docs_df: DataFrame,
    host: Column | str = "source",
    max_documents: int = MAX_DOCUMENTS,
    max_share: float = MAX_SHARE,
    min_kept_share: float = MIN_KEPT_SHARE,
) -> DataFrame:
    """Remove lines with a high document frequency within their host.

    A line is frequent if it appears in more than ``max_documents`` distinct documents from the host
    and in more than ``max_share`` of the host's non-blank documents. Adds ``n_removed_lines``,
    ``removed_chars`` and ``depleted``, which flags a document for rejection when less than
    ``min_kept_share`` of the characters in its non-blank lines remain.

    Null hosts are grouped as one host. Rows with the same ``doc_id`` and text, including nulls, count
    as one document and get the same result. Null or empty text is unchanged and not flagged as
    depleted. Blank lines are always preserved, text is never truncated, and empty input stays empty.
    """
    keys = (
        F.xxhash64("doc_id").alias("id_key"),
        F.xxhash64(F.xxhash64(host), text_or_empty()).alias("text_key"),
    )
    with short_lived_shuffles(docs_df.sparkSession):
        lines_df = _hash_lines(
            docs_df.select(
                *keys, F.xxhash64(host).alias("host"), text_or_empty().alias("text")
            )
        )
        frequent_lookup = as_lookup(
            _find_frequent_lines(lines_df, max_documents, max_share)
        )
        removals_lookup = as_lookup(
            _summarize_removed_lines(
                join_lookup(lines_df, frequent_lookup, ["host", "key"], "left")
            )
        )
    return unnest_row(
        join_lookup(
            nest_row(docs_df, *keys),
            removals_lookup,
            _DOCUMENT_KEY_COLUMNS,
            "left",
            keys=lines_df.filter(F.col("number") == 0),
        ),
        text=F.when(F.col("numbers").isNull(), F.col("row.text")).otherwise(
            _remove_lines(F.col("row.text"))
        ),
        n_removed_lines=F.coalesce(F.array_size("numbers"), F.lit(0)).cast("long"),
        removed_chars=F.coalesce("removed_chars", F.lit(0)),
        depleted=F.coalesce(
            F.col("chars") - F.col("removed_chars") < min_kept_share * F.col("chars"),
            F.lit(False),
        ),
    )


def _hash_lines(docs_df: DataFrame) -> DataFrame:
    """Explode documents into one row per non-blank line, with its ``number``, ``key`` and ``chars``."""
    lines_df = docs_df.select(
        *_DOCUMENT_KEY_COLUMNS,
        "host",
        F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    hashed_df = lines_df.withColumns(
        {"key": line_key(F.col("line")), "chars": F.length("line")}
    ).drop("line")
    # Materialize before dropping blank lines, or Spark would recompute each key to evaluate the filter.
    return stash(hashed_df).filter(F.col("key").isNotNull())


def _find_frequent_lines(
    lines_df: DataFrame, max_documents: int, max_share: float
) -> DataFrame:
    """Return ``host``, ``key`` and ``documents`` for each frequent line.

    Both counts are partially aggregated before a group is shuffled to a single task.
    """
    doc_count = F.count_distinct(*_DOCUMENT_KEY_COLUMNS)
    host_totals_lookup = as_lookup(
        lines_df.groupBy("host")
        .agg(doc_count.alias("total"))
        .filter(F.col("total") > max_documents)
    )
    line_counts_df = (
        lines_df.groupBy("host", "key")
        .agg(doc_count.alias("documents"))
        .filter(F.col("documents") > max_documents)
    )
    joined_df = join_lookup(stash(line_counts_df), host_totals_lookup, ["host"])
    return joined_df.filter(F.col("documents") > max_share * F.col("total")).drop(
        "total"
    )


def _summarize_removed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the removed line ``numbers`` and the removed and total character counts per affected document."""
    deduplicated_df = lines_df.select(
        *_DOCUMENT_KEY_COLUMNS,
        "number",
        "chars",
        F.col("documents").isNotNull().alias("removed")
    ).distinct()
    removals_df = deduplicated_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(F.when(F.col("removed"), F.col("number"))).alias("numbers"),
        F.sum(F.when(F.col("removed"), F.col("chars"))).alias("removed_chars"),
        F.sum("chars").alias("chars"),
    )
    return removals_df.filter(F.col("removed_chars") > 0)


def _remove_lines(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "numbers"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
