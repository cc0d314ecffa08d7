"""Correction rule files: JSON documents with ``Drop`` and ``Fix`` sections.

Files are applied in file number order. The number comes from the file name prefix (``020-agencies.json``)
or the partition directory (``file_no=20/``). At most one file may be unnumbered; it defaults to 0.
"""

import re
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.sources import files

_FILE_NUMBER = r"/(?:file_no=(?=-?\d+/[^/]*$)|(?=\d[^/]*$))(-?\d+)"


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one rule file, or all rule files under a directory, into ``file_no`` and ``body`` columns."""
    text_df = spark.read.option("recursiveFileLookup", "true").text(
        path, wholetext=True
    )
    _validate_rule_files(spark, [unquote(uri) for uri in text_df.inputFiles()])
    file_no = F.regexp_extract("_metadata.file_path", _FILE_NUMBER, 1).try_cast("long")
    return text_df.select(
        F.coalesce(file_no, F.lit(0)).alias("file_no"), F.col("value").alias("body")
    )


def _validate_rule_files(spark: SparkSession, paths: list[str]) -> None:
    """Reject empty files, which Spark silently skips, and duplicate file numbers, which make the order ambiguous."""
    if empty_paths := [path for path in paths if not files.get_size_bytes(spark, path)]:
        raise ValueError(f"Empty rule files: {', '.join(empty_paths)}")
    file_no_counts = Counter(
        int(match[1]) if (match := re.search(_FILE_NUMBER, path)) else 0
        for path in paths
    )
    if duplicates := sorted(
        file_no for file_no, count in file_no_counts.items() if count > 1
    ):
        raise ValueError(f"Several rule files have the numbers {duplicates}")


def write_rule_files(rule_files: DataFrame, output_dir: str) -> None:
    """Write each ``body`` to a separate file under ``output_dir``, which must not already exist."""
    rule_files.select("file_no", "body").write.partitionBy("file_no").text(output_dir)
