"""The outlier detection job, plus its exports for manual review and for the correction job."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.operators import triage
from awardlens.operators.outliers import (
    DEFAULT_OUTLIER_CONFIG,
    OutlierConfig,
    format_outlier_report,
)
from awardlens.plans.outcome import report_run
from awardlens.skew.joins import lookup_from_materialized
from awardlens.sources.partitioned import write_table
from awardlens.sources.scratch import scope, materialize_with_metrics

RULES_PER_FILE = 1000
# Draft file numbers start here so that drafts can sit alongside hand-written rule files and run after them.
FIRST_DRAFT_FILE = 1000


class OutlierRun(NamedTuple):
    """Both outputs, read back from storage, and a single row of input and output counts."""

    stats: DataFrame
    flagged: DataFrame
    counts: DataFrame


@scope()
def find_outliers(
    rows: DataFrame, folder: str, check: OutlierConfig = DEFAULT_OUTLIER_CONFIG
) -> OutlierRun:
    """Write per-contractor statistics and the flagged rows, highest robust z-score first."""
    amounts = check.contractor_amounts(rows, "contractid")
    stats = write_table(check.stats(amounts), f"{folder}/contractor_stats")
    report = format_outlier_report(
        check.flag(amounts, stats=lookup_from_materialized(stats))
    )
    flagged = write_table(
        report.orderBy(F.desc("robust_z"), F.desc("amount")), f"{folder}/flagged"
    )
    counts = _count_rows_per_table(
        scanned_rows=rows, contractors_with_stats=stats, flagged_rows=flagged
    )
    report_run(rows.sparkSession, folder, counts.first().asDict())
    return OutlierRun(stats, flagged, counts)


def _count_rows_per_table(**tables: DataFrame) -> DataFrame:
    tagged = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("table")) for name, df in tables.items()),
    )
    return tagged.agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in tables)
    )


@scope()
def write_contractor_stats(
    rows: DataFrame, path: str, check: OutlierConfig = DEFAULT_OUTLIER_CONFIG
) -> DataFrame:
    """Write only the per-contractor statistics, for example as a baseline for scoring new amounts."""
    return write_table(check.stats(check.contractor_amounts(rows)), path)


@scope()
def write_review_queue(
    rows: DataFrame,
    decisions: DataFrame,
    path: str,
    check: OutlierConfig = DEFAULT_OUTLIER_CONFIG,
) -> DataFrame:
    """Write the flagged rows that still need a review decision, highest robust z-score first."""
    queue = triage.build_review_queue(rows, decisions, check)
    return write_table(queue.orderBy(F.desc("robust_z"), F.desc("amounttopay")), path)


def write_fix_proposals(
    rows: DataFrame, folder: str, check: OutlierConfig = DEFAULT_OUTLIER_CONFIG
) -> DataFrame:
    """Write draft rule files for amounts off by a factor of 1,000 to a new folder, and return the draft fixes."""
    drafts, metrics = materialize_with_metrics(
        triage.propose_thousandfold_fixes(rows, check), drafts=F.count("*")
    )
    fields = ("normalized_contractors", "contractid", "amounttopay", "amounttopay_new")
    file_no = (
        F.pmod(F.xxhash64(*fields), F.lit(metrics["drafts"] // RULES_PER_FILE + 1))
        + FIRST_DRAFT_FILE
    )
    fixes = F.sort_array(F.collect_list(F.struct(*fields))).alias("Fix")
    rule_files = drafts.groupBy(file_no.alias("file_no")).agg(fixes)
    rule_files.write.partitionBy("file_no").option("pretty", "true").json(folder)
    return drafts
