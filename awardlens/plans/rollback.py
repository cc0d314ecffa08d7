"""Roll back the store after a faulty download, import or rule file, and diff its versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.plans.daily import get_run_versions
from awardlens.plans.store import Store
from awardlens.schema import KEYED_CONTRACTS
from awardlens.sources.catalog import SEEN, TABLE

# Append-only state: the change feed that consumers have read, allocated sequence numbers and stored rule sets.
_ROLLBACK_EXCLUDED = (f"{TABLE}feed", f"{SEEN}feed", "runs", "batches", "rules/")


def restore(store: Store, version: int) -> None:
    """Restore all stages, votes, indexes and ledgers to ``version``, committed as one new version.

    Only a manifest is written, so the cost is independent of the row count, and a restore can itself
    be rolled back. Fails without making changes if any files of that version have been deleted.

    Files that landed after that version are treated as new again: the next refresh applies those whose
    fetches are still listed. The change feed is never rewritten. The next daily run appends the net
    effect of both steps to it, and the next report update rebuilds the affected reports.
    """
    store.catalog.restore(version, _ROLLBACK_EXCLUDED)


def rollback_run(store: Store, run_no: int) -> None:
    """:func:`restore` the version that a daily run started from. All later changes are rolled back too."""
    if (run_version := get_run_versions(store).get(run_no)) is None:
        raise ValueError(f"Run {run_no} has published nothing")
    restore(store, run_version - 1)


def diff_versions(
    store: Store, from_version: int, to_version: int | None = None
) -> DataFrame:
    """Return each distinct cleaned row whose count differs between two versions, with the change as ``delta``.

    ``to_version`` defaults to the latest and may precede ``from_version``. Only files that are missing from
    one version, or whose masked rows differ, are read. Extra fields are not compared.
    """
    to_version = store.catalog.version if to_version is None else to_version
    if from_version > to_version:
        return diff_versions(store, to_version, from_version).withColumn(
            "delta", -F.col("delta")
        )
    old_table, new_table = (
        Store(store.spark, store.root, version).fixed
        for version in (from_version, to_version)
    )
    old_state = old_table.state()
    years = new_table.differing_from(old_state)
    return new_table.changes_since(old_state, years).net(
        *KEYED_CONTRACTS.names, by_digest=bool(years)
    )
