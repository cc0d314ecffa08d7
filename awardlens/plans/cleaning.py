"""Cleaning job: normalize raw contracts, add match keys, merge spelling variants and apply corrections."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.dates import EpochUnit
from awardlens.functions.numbers import count_sum, money_sum
from awardlens.operators import normalize, spellings
from awardlens.parallel import run_concurrently
from awardlens.plans import votes
from awardlens.plans.outcome import report_run
from awardlens.plans.rule_sets import RuleSet
from awardlens.plans.stages import Years, require_years
from awardlens.plans.store import ROW_ID, Store
from awardlens.schema import YEAR
from awardlens.session import small_tasks
from awardlens.sources.bookmarks import Bookmark, StalePartitions
from awardlens.sources.scratch import observe_metrics, scope
from awardlens.sources.versioned import Changes, VersionedTable

STAGES = ("raw", "normalized", "merged", "fixed")


@dataclass(frozen=True)
class CleaningOptions:
    """Parsing options, and whether the normalized stage is persisted or passed directly to the merge."""

    unit: EpochUnit = "auto"
    free_text: bool = False
    strip: Literal["all", "first"] = "all"
    keep_normalized: bool = False


DEFAULT_OPTIONS = CleaningOptions()


@dataclass
class CleaningReport:
    """Run metrics: updated years per stage, and changed-cell and match-key counts per column."""

    years: dict[str, list[int]] = field(default_factory=dict)
    changed_cells: Counter[str] = field(default_factory=Counter)
    merged_names: dict[str, Counter[str]] = field(default_factory=dict)


@scope()
def clean(
    store: Store,
    rules_path: str | None = None,
    years: Years = None,
    options: CleaningOptions = DEFAULT_OPTIONS,
    stop_after: Literal["merged", "fixed"] = "fixed",
    from_scratch: bool = False,
) -> CleaningReport:
    """Update the merged and fixed tables for the given years (all by default).

    A year is fully rebuilt only if it was imported, the options changed, or ``from_scratch`` is set.
    Otherwise each stage incrementally applies the deletes and inserts of its input, and new rules
    rewrite only the rows they treat differently. Each stage is committed as one version, so an
    interrupted run can be resumed by rerunning it. A missing year or rule column fails the run
    before anything is written.
    """
    available_years = store.raw.partitions()
    require_years(years or [], available_years)
    rules = RuleSet.load(store, rules_path)
    run = _CleaningRun(
        store, available_years if years is None else years, options, from_scratch
    )
    with small_tasks(store.spark):
        if options.keep_normalized:
            run.normalize()
        run.merge()
        if stop_after == "fixed":
            run.fix(rules)
    if run.report.years:
        with store.transaction():
            for stage in STAGES:
                getattr(store, stage).fold_large_masks()
        report_run(store.spark, store.root, vars(run.report))
    return run.report


@dataclass
class _CleaningRun:
    """The stages and shared state of a single cleaning run."""

    store: Store
    years: Sequence[int]
    options: CleaningOptions
    from_scratch: bool
    report: CleaningReport = field(default_factory=CleaningReport)

    def normalize(self) -> None:
        bookmark = Bookmark(self.store.raw, "normalized")
        with self._stage(
            bookmark, asdict(self.options)
        ) as stale, self._counting_cells() as normalize_with_metrics:
            _sync_stage(self.store.normalized, bookmark, stale, normalize_with_metrics)

    def merge(self) -> None:
        is_raw = not self.options.keep_normalized
        bookmark = Bookmark(
            self.store.raw if is_raw else self.store.normalized, "merged"
        )
        with self._stage(
            bookmark, asdict(self.options)
        ) as stale, self._counting_cells() as normalize_with_metrics:

            def add_keys(
                df: DataFrame, normalize_fn: Callable[[DataFrame], DataFrame]
            ) -> DataFrame:
                return spellings.add_match_keys(
                    normalize_fn(df) if is_raw else df, strip=self.options.strip
                )

            if stale.anew:
                source_df = bookmark.source.read(stale.anew, internal=True)
                # Drop unused columns explicitly: Spark does not push column pruning below observed metrics.
                source_df = source_df.drop(
                    *set(source_df.columns)
                    - {*self.store.merged.schema.names, *ROW_ID.names}
                )
                # Omitting metrics lets the vote skip date parsing; omitting keys lets it derive one per spelling.
                vote_input_df = add_keys(source_df, normalize.normalize)
                vote_input_df = (
                    vote_input_df.select(*source_df.columns)
                    if self.options.strip == "all"
                    else vote_input_df
                )
                self._count_names(
                    votes.merge_full(
                        self.store,
                        add_keys(source_df, normalize_with_metrics),
                        vote_input_df,
                        stale.anew,
                    )
                )
            if stale.behind:
                removed_df, added_df = bookmark.changes(stale.behind)
                changes = Changes(
                    add_keys(removed_df, normalize.normalize),
                    add_keys(added_df, normalize_with_metrics),
                )
                self._count_names(
                    votes.merge_incremental(self.store, changes, stale.behind)
                )

    def fix(self, rules: RuleSet) -> None:
        bookmark = Bookmark(self.store.merged, "fixed")
        with self.store.transaction():
            if not self.from_scratch:
                self._note_years("fixed", rules.take_over(bookmark, self.years))
            with self._stage(bookmark, rules.settings) as stale:
                fixed_table = self.store.fixed
                run_concurrently(
                    self.store.spark,
                    lambda: _sync_stage(fixed_table, bookmark, stale, rules.apply),
                    rules.keep,
                )

    @contextmanager
    def _stage(self, bookmark: Bookmark, settings: object) -> Iterator[StalePartitions]:
        """Yield the stale year partitions. The block's writes and the bookmark update share one transaction."""
        with self.store.transaction():
            stale = (
                StalePartitions(list(self.years), [])
                if self.from_scratch
                else bookmark.due(self.years, settings)
            )
            yield stale
            bookmark.advance(years := stale.anew + stale.behind)
            bookmark.settle(years, settings)
        self._note_years(bookmark.follower, years)

    @contextmanager
    def _counting_cells(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that normalizes rows and reports changed-cell counts. The block must write its output."""
        observations = []

        def normalize_with_metrics(raw_df: DataFrame) -> DataFrame:
            with_originals_df = normalize.normalize_keeping_originals(
                raw_df, self.options.unit, self.options.free_text
            )
            observed_df, observation = observe_metrics(
                with_originals_df, **normalize.changed_cells(with_originals_df)
            )
            observations.append(observation)
            return normalize.drop_originals(observed_df)

        yield normalize_with_metrics
        for observation in observations:
            self.report.changed_cells.update(observation.get)

    def _count_names(self, metrics: votes.MergeMetrics) -> None:
        for column, column_metrics in metrics.items():
            self.report.merged_names.setdefault(column, Counter()).update(
                column_metrics
            )

    def _note_years(self, stage: str, years: list[int]) -> None:
        if years:
            self.report.years[stage] = sorted(
                {*self.report.years.get(stage, []), *years}
            )


def _sync_stage(
    target: VersionedTable,
    bookmark: Bookmark,
    stale: StalePartitions,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Update the stale partitions of a stage that transforms each row independently."""
    if stale.anew:
        target.replace(
            transform(bookmark.source.read(stale.anew, internal=True)), stale.anew
        )
    if stale.behind:
        removed_df, added_df = bookmark.changes(stale.behind)
        target.edit(
            target.find(removed_df.select(*ROW_ID.names), ROW_ID.names, stale.behind),
            transform(added_df),
        )


def reconcile_stages(store: Store) -> DataFrame:
    """Return row count, total amount and distinct contractor count for each year and stored stage."""
    stage_dfs = (
        getattr(store, stage)
        .read()
        .select(YEAR, F.lit(stage).alias("stage"), "contractors", "amounttopay")
        for stage in STAGES
    )
    contractor_totals_df = (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy(YEAR, "stage", "contractors")
        .agg(F.count("*").alias("rows"), F.sum("amounttopay").alias("amount"))
    )
    year_stages_df = (
        store.raw.read()
        .select(YEAR)
        .distinct()
        .withColumn("stage", F.explode(F.lit(list(STAGES))))
    )
    return (
        contractor_totals_df.unionByName(year_stages_df, allowMissingColumns=True)
        .groupBy(YEAR, "stage")
        .agg(
            count_sum("rows").alias("row_count"),
            money_sum("amount").alias("amount"),
            F.count("contractors").alias("contractor_values"),
        )
    )
