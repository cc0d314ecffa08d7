"""Streaming jobs for contract rows and review decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.contractors import contractor_label
from awardlens.functions.keys import has_match_key, match_key
from awardlens.operators.outliers import DEFAULT_OUTLIER_CONFIG, OutlierConfig
from awardlens.operators.spellings import select_canonical
from awardlens.schema import DOUBLE, INT, LONG, MONEY, TEXT, YEAR, struct_of
from awardlens.skew.joins import as_lookup
from awardlens.sources.partitioned import read_parquet
from awardlens.sources.scratch import scope, stash
from awardlens.streaming.runner import run_available_now
from awardlens.streaming.sinks import KeyedTable, append_batch

CANONICAL_CONTRACTORS = struct_of(
    grant_year=INT,
    norm_value=TEXT,
    canonical=TEXT,
    freq=LONG,
    total_rows=LONG,
    variants=LONG,
)
ALERTS = struct_of(
    contractor=TEXT,
    contractid=LONG,
    grant_year=INT,
    amounttopay=MONEY,
    n_obs=LONG,
    median_amount=DOUBLE,
    mad=DOUBLE,
    robust_z=DOUBLE,
)


def track_canonical_contractors(
    rows: DataFrame, path: str, checkpoint: str
) -> DataFrame:
    """Update and return the lookup table of canonical spellings by year and contractor match key.

    The stream counts rows per spelling and upserts the changed counts into a table of all spellings.
    The canonical spelling is then recomputed only for the keys whose counts changed.
    """
    key_cols = [YEAR, "norm_value"]
    spelling_counts = (
        rows.filter(has_match_key("contractors"))
        .groupBy(YEAR, F.col("contractors").alias("raw_value"))
        .agg(F.count("*").alias("freq"))
        .withColumn("norm_value", match_key("raw_value"))
    )
    counts_table = KeyedTable(
        rows.sparkSession,
        f"{checkpoint}/votes",
        spelling_counts.schema,
        [*key_cols, "raw_value"],
    )
    canonical_table = KeyedTable(
        rows.sparkSession, path, CANONICAL_CONTRACTORS, key_cols
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert(updates := stash(batch_df), batch_id)
        canonical_table.upsert(
            select_canonical(
                counts_table.read(as_lookup(updates.select(*key_cols).distinct())),
                [YEAR],
            ),
            batch_id,
        )

    run_available_now(spelling_counts, checkpoint, write_batch, "update")
    return canonical_table.read()


@scope()
def raise_outlier_alerts(
    raw: DataFrame,
    history: DataFrame,
    path: str,
    checkpoint: str,
    check: OutlierConfig = DEFAULT_OUTLIER_CONFIG,
) -> DataFrame:
    """Append an alert for each raw row that is an outlier against the contractor statistics in ``history``."""
    stats = as_lookup(history.filter(F.col("mad") > 0))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = check.eligible(batch_df).withColumn(
            "contractors", contractor_label("contractors")
        )
        flagged_df = check.flag(
            labelled_df.withColumn("contractor", match_key("contractors")), stats=stats
        )
        append_batch(flagged_df.select(*ALERTS.names), batch_id, path)

    run_available_now(
        raw.select("contractid", "contractors", "amounttopay", YEAR),
        checkpoint,
        write_batch,
    )
    return read_parquet(raw.sparkSession, path, ALERTS)


def track_review_status(decisions: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Upsert each contract's latest decision, by review time rather than arrival order, and return the table."""
    key_cols = ["contractid", "normalized_contractors"]
    latest_decision = F.max(
        F.struct("reviewed_at", "review_id", "verdict", "amounttopay_new")
    )
    output_cols = ("review_id", "verdict", "amounttopay_new", "reviewed_at")
    status_df = (
        decisions.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            *(latest_decision[name].alias(name) for name in output_cols),
            F.count("*").alias("decisions"),
        )
    )
    status_table = KeyedTable(decisions.sparkSession, path, status_df.schema, key_cols)
    run_available_now(status_df, checkpoint, status_table.upsert, "update")
    return status_table.read()
