"""Daily job: process newly landed files into one new store version and a change feed."""

from pyspark.sql import DataFrame

from awardlens.plans.cleaning import DEFAULT_OPTIONS, CleaningOptions
from awardlens.plans.refresh import refresh_and_clean
from awardlens.plans.store import Store
from awardlens.schema import KEYED_CONTRACTS
from awardlens.sources.bookmarks import Bookmark
from awardlens.sources.scratch import scope


@scope()
def run_daily(
    store: Store,
    runs: DataFrame,
    landing: str,
    rules_path: str | None = None,
    options: CleaningOptions = DEFAULT_OPTIONS,
    run_no: int | None = None,
) -> DataFrame:
    """Refresh and clean the store, then read back and return this run's partition of ``store.feed``.

    The change feed contains each distinct cleaned row whose occurrence count changed, with the
    difference in ``delta``. Applying the feed to the cleaned table as of before the first run
    reproduces the table as of the last run, including changes made by other jobs in between.

    The ledger, all stages and the feed are committed atomically as one version, so an interrupted
    run leaves no partial state and is safe to retry. A run with nothing to do commits nothing.
    ``run_no`` defaults to the next run number; an already committed run is only read back.
    """
    with store.transaction():
        run_versions = get_run_versions(store)
        run_no = max(run_versions, default=0) + 1 if run_no is None else run_no
        if run_no not in run_versions:
            if run_no < max(run_versions, default=run_no):
                raise ValueError(f"Run {run_no} cannot follow run {max(run_versions)}")
            previous_state = (
                Bookmark(store.fixed, "feed").seen()
                if run_versions
                else store.fixed.state()
            )
            refresh_and_clean(store, runs, landing, rules_path, options)
            fixed_table = store.fixed
            if changed_years := fixed_table.differing_from(previous_state):
                changes_df = fixed_table.changes_since(
                    previous_state, changed_years
                ).net(*KEYED_CONTRACTS.names, by_digest=True)
                store.feed.append(changes_df.selectExpr("*", f"{run_no:d} AS run_no"))
            if changed_years or store.catalog.has_changes():
                Bookmark(fixed_table, "feed").catch_up()
                store.catalog.put(
                    "runs", run_versions | {run_no: store.catalog.version + 1}
                )
    return store.feed.read([run_no])


def get_run_versions(store: Store) -> dict[int, int]:
    """Map each run number to its committed version. ``store.landed_files`` lists the files each version ingested."""
    return {
        int(run_no): version
        for run_no, version in store.catalog.get("runs", {}).items()
    }
