"""Command-line interface: ``python -m awardlens <job> ...`` or ``spark-submit awardlens/__main__.py <job> ...``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from awardlens.operators.outliers import DEFAULT_OUTLIER_CONFIG, OutlierConfig
from awardlens.operators.terms import GOVERNOR_TERMS, load_terms
from awardlens.plans import layout, outliers, reports, rollback
from awardlens.plans.cleaning import CleaningOptions, clean
from awardlens.plans.daily import run_daily
from awardlens.plans.ingest import import_yearly_files
from awardlens.plans.outlier_board import OutlierTracker
from awardlens.plans.searching import SearchableTable
from awardlens.plans.store import Store
from awardlens.schema import (
    DIMENSIONS,
    FETCH_RUNS,
    OPTIONAL_COLUMNS,
    SEARCH_REQUESTS,
    struct_of,
)
from awardlens.session import build_session
from awardlens.sources.scratch import scope
from awardlens.sources.versioned import VersionedTable
from awardlens.streaming import pages as page_jobs
from awardlens.streaming.runner import read_page_stream


def _run_import_years(store: Store, args: Namespace) -> None:
    """Load a folder of yearly Parquet files into the raw table, replacing their years."""
    import_yearly_files(store, args.files)


def _run_clean(store: Store, args: Namespace) -> None:
    """Normalize, merge spellings and correct the years that are out of date."""
    years = args.years or _require_stored_years(store.raw)
    clean(
        store,
        args.rules,
        years,
        _build_cleaning_options(args),
        from_scratch=args.from_scratch,
    )


def _run_refresh(store: Store, args: Namespace) -> None:
    """Merge newly landed downloads into the raw table, and clean the rows that this changes."""
    runs_df = store.spark.read.schema(FETCH_RUNS).parquet(args.runs)
    options = _build_cleaning_options(args)
    if args.checkpoint:
        pages_df = read_page_stream(store.spark, args.landing)
        page_jobs.refresh_and_clean(
            pages_df, runs_df, store, args.checkpoint, args.rules, options
        )
    else:
        run_daily(store, runs_df, args.landing, args.rules, options, args.run_no)


def _run_outliers(store: Store, args: Namespace) -> None:
    """Flag the amounts that lie far from their contractor's usual amount."""
    table = store.fixed if args.corrected else store.merged
    contracts_df = table.read(_require_stored_years(table))
    config = OutlierConfig(args.floor, args.min_rows, args.threshold)
    if args.changes:
        OutlierTracker(table, config).update().write.parquet(args.changes)
    else:
        outliers.find_outliers(contracts_df, store.outliers, config)
    if args.propose:
        outliers.write_fix_proposals(contracts_df, args.propose, config)


def _run_report(store: Store, args: Namespace) -> None:
    """Write the share reports: those that are out of date, or the chosen ones."""
    terms = (
        load_terms(store.spark.read.parquet(args.terms_table))
        if args.terms_table
        else GOVERNOR_TERMS
    )
    contracts_df = store.fixed.read(_require_stored_years(store.fixed))
    options = {
        "term_names": args.terms,
        "dimensions": args.dimensions or DIMENSIONS,
        "with_ids": not args.no_ids,
    }
    if args.publish:
        reports.publish_reports(contracts_df, terms, args.publish, **options)
    elif args.terms or args.dimensions:
        reports.write_reports(contracts_df, terms, store.reports, **options)
    else:
        reports.update_reports(store, terms, with_ids=not args.no_ids)


def _run_search(store: Store, args: Namespace) -> None:
    """Answer a table of searches from the fixed table, after indexing any new contractor names."""
    _require_stored_years(store.fixed)
    table = SearchableTable(store.fixed)
    table.update_index()
    requests_df = store.spark.read.schema(
        struct_of(SEARCH_REQUESTS, OPTIONAL_COLUMNS)
    ).parquet(args.requests)
    table.search(requests_df).write.parquet(args.output)


def _run_export(store: Store, args: Namespace) -> None:
    """Copy one version of a table into a plain, partitioned Parquet folder."""
    table = getattr(
        Store(store.spark, store.root, args.version or store.catalog.version),
        args.table,
    )
    table.read(_require_stored_years(table)).write.partitionBy(table.column).parquet(
        args.output
    )


def _run_diff(store: Store, args: Namespace) -> None:
    """Write the cleaned rows in which two versions differ, each with its change in copies."""
    rollback.diff_versions(store, args.since, args.until).write.parquet(args.output)


def _run_restore(store: Store, args: Namespace) -> None:
    """Go back to an earlier version, or to before a daily run, without rewriting any data."""
    if args.before_run is None:
        rollback.restore(store, args.version)
    else:
        rollback.rollback_run(store, args.before_run)


def _run_compact(store: Store, args: Namespace) -> None:
    """Rewrite years clustered by day, without the masks and small files of daily runs."""
    layout.compact(store, args.years or _require_stored_years(store.raw))


def _run_list_unused(store: Store, args: Namespace) -> None:
    """Print the data files that the latest versions do not need. Nothing is removed."""
    for path in store.catalog.unused_files(args.keep):
        print(path)


def _require_stored_years(table: VersionedTable) -> list[int]:
    """Return the table's year partitions. Raise if there are none, which most likely means a mistyped path."""
    if not (years := table.partitions()):
        raise FileNotFoundError(f"No years are stored in {table.path}")
    return years


def _build_cleaning_options(args: Namespace) -> CleaningOptions:
    return CleaningOptions(
        args.epoch_unit, args.free_text_dates, args.strip, args.keep_normalized
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="awardlens", description="Clean and analyze a register of contracts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable[[Store, Namespace], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "store", help="the folder that holds the raw, merged and fixed tables"
        )
        command.set_defaults(run=handler)
        return command

    def add_cleaning_job(
        name: str, handler: Callable[[Store, Namespace], None]
    ) -> ArgumentParser:
        command = add_job(name, handler)
        # Require an explicit choice so that omitting --rules cannot silently undo all corrections.
        rules_group = command.add_mutually_exclusive_group(required=True)
        rules_group.add_argument(
            "--rules", help="a JSON rule file, or a folder of numbered ones"
        )
        rules_group.add_argument(
            "--no-rules", action="store_true", help="leave the fixed table uncorrected"
        )
        command.add_argument(
            "--epoch-unit", choices=["auto", "ms", "s"], default="auto"
        )
        command.add_argument(
            "--free-text-dates",
            action="store_true",
            help="also read dates such as 'Apr 14, 2016'",
        )
        command.add_argument(
            "--strip",
            choices=["all", "first"],
            default="all",
            help="the separators a key loses",
        )
        command.add_argument(
            "--keep-normalized",
            action="store_true",
            help="also store the normalized stage",
        )
        return command

    command = add_job("import", _run_import_years)
    command.add_argument(
        "files", help="a folder of files such as contracts_2024.parquet"
    )

    command = add_cleaning_job("clean", _run_clean)
    command.add_argument("--years", type=int, nargs="+")
    command.add_argument(
        "--from-scratch",
        action="store_true",
        help="also redo years that are up to date",
    )

    command = add_cleaning_job("refresh", _run_refresh)
    command.add_argument(
        "--landing", required=True, help="the folder of landed result pages"
    )
    command.add_argument("--runs", required=True, help="the Parquet table of downloads")
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--run-no",
        type=int,
        help="this run's number in the feed of changes; by default the next",
    )
    mode_group.add_argument(
        "--checkpoint", help="run as a stream that saves its progress here"
    )

    command = add_job("outliers", _run_outliers)
    command.add_argument(
        "--corrected",
        action="store_true",
        help="score the fixed instead of the merged table",
    )
    command.add_argument("--floor", type=int, default=DEFAULT_OUTLIER_CONFIG.floor)
    command.add_argument(
        "--min-rows", type=int, default=DEFAULT_OUTLIER_CONFIG.min_rows
    )
    command.add_argument(
        "--threshold", type=float, default=DEFAULT_OUTLIER_CONFIG.threshold
    )
    command.add_argument(
        "--propose", help="a new folder for draft rules against thousandfold amounts"
    )
    command.add_argument(
        "--changes",
        help="score only changed contractors; a new folder for each flag's status",
    )

    command = add_job("report", _run_report)
    command.add_argument(
        "--terms-table",
        help="a Parquet table of terms to use instead of the governors'",
    )
    command.add_argument("--terms", nargs="+", help="names of terms")
    command.add_argument("--dimensions", nargs="+", choices=DIMENSIONS, type=str.lower)
    command.add_argument(
        "--no-ids", action="store_true", help="leave out the lists of contract ids"
    )
    command.add_argument(
        "--publish", help="write the reports with Spanish labels to this folder instead"
    )

    command = add_job("search", _run_search)
    command.add_argument("requests", help="a Parquet table of searches")
    command.add_argument("output", help="a new folder for their pages of results")

    command = add_job("export", _run_export)
    command.add_argument("output", help="a new folder")
    command.add_argument(
        "--table", choices=["raw", "merged", "fixed", "feed"], default="fixed"
    )
    command.add_argument("--version", type=int, help="by default the latest")

    command = add_job("diff", _run_diff)
    command.add_argument("output", help="a new folder")
    command.add_argument("--since", type=int, required=True, help="a version")
    command.add_argument(
        "--until", type=int, help="another version; by default the latest"
    )

    target_group = add_job("restore", _run_restore).add_mutually_exclusive_group(
        required=True
    )
    target_group.add_argument("--version", type=int)
    target_group.add_argument(
        "--before-run", type=int, help="the number of the first daily run to take back"
    )

    add_job("compact", _run_compact).add_argument("--years", type=int, nargs="+")
    add_job("unused", _run_list_unused).add_argument(
        "--keep", type=int, default=30, help="the versions that must stay readable"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("awardlens").setLevel(logging.INFO)
    with scope():
        args.run(
            Store(SparkSession.getActiveSession() or build_session(), args.store), args
        )
