"""Test incremental outlier updates against a full recompute. All pages are synthetic."""

from awardlens.operators.outliers import OutlierConfig
from awardlens.plans.outlier_board import OutlierTracker
from awardlens.plans.refresh import refresh_raw
from awardlens.queries import inputs
from awardlens.queries.amounts_sql import AMOUNT_OUTLIERS, CONTRACTOR_AMOUNT_STATS
from awardlens.queries.common_sql import normalized
from awardlens.queries.downloads_sql import REFRESH_RAW_TABLE
from awardlens.schema import CONTRACTS
from tests.support import assert_same_rows, frame, run_sql, collect_sorted_tuples


def make_awards_df(spark, **amounts_in_thousands: list[int]):
    rows = [
        {"contractors": name, "amounttopay": 1000 * amount, "grant_year": 2020 + i % 2}
        for name, amounts in amounts_in_thousands.items()
        for i, amount in enumerate(amounts)
    ]
    return frame(spark, CONTRACTS, rows)


def test_outliers_and_stats_match_full_recompute_after_multiple_refreshes(
    spark, awkward
):
    store, (runs, pages) = inputs.create_raw_store(
        spark, awkward
    ), inputs.read_runs_and_pages(spark, awkward)
    tracker = OutlierTracker(store.raw, OutlierConfig(), is_raw=True)
    for page_filter in ("fetch_id % 2 = 0", "true"):
        refresh_raw(store, runs, pages.filter(page_filter))
        tracker.compact()
        tracker.update()
    refreshed_sql = normalized(f"({REFRESH_RAW_TABLE})")
    for df, sql in [
        (tracker.outliers(), AMOUNT_OUTLIERS),
        (tracker.stats.read(), CONTRACTOR_AMOUNT_STATS),
    ]:
        assert_same_rows(
            collect_sorted_tuples(df),
            run_sql(awkward, sql.replace("contract_rows", refreshed_sql))[1],
        )
