"""Write share reports, partitioned by term and dimension, and update them incrementally."""

import re
import unicodedata
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.binding import map_values
from awardlens.operators.shares import validate_dimensions, build_share_report
from awardlens.operators.terms import Term, select_terms, filter_by_terms
from awardlens.plans.store import Store
from awardlens.schema import DIMENSIONS, YEAR
from awardlens.sources.files import fingerprint, read_json_sidecar, write_note
from awardlens.sources.partitioned import read_parquet, replace_partitions
from awardlens.sources.scratch import scope, stash

# The names and Spanish column labels of the published reports.
REPORT_NAMES = {
    "contractors": "Combined_by_Contractors",
    "service": "Combined_by_Service",
    "entityname": "Combined_by_EntityName",
}
CATEGORY_LABELS = {
    "contractors": "Contratista",
    "service": "Servicio",
    "entityname": "Entidad",
}
MEASURE_LABELS = {
    "all_amount": "All_CuantíaEnContratos",
    "all_cancelled": "All_UniqueCancelledContracts",
    "all_contracts": "All_UniqueContracts",
    "amount": "Cuantía Total",
    "amount_pct": "% Cuantía Total",
    "cancelled": "Contratos Cancelados",
    "cancelled_pct": "% Contratos Cancelados",
    "cancelled_ids": "ContractIds de Todos Cancelados",
    "contracts": "Contratos Unicos",
    "contracts_pct": "% Contratos Total",
    "contract_ids": "ContractIds de Este Grupo",
}


def period_folder_name(term_name: str) -> str:
    """Return a readable folder name for a term that is valid and unique on every file system."""
    ascii_name = (
        unicodedata.normalize("NFKD", term_name).encode("ascii", "ignore").decode()
    )
    return f"{re.sub(r'[^0-9A-Za-z-]+', '_', ascii_name)[:80]}_{fingerprint(term_name)[:8]}"


def _with_period(report: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Add each term's folder name as ``period``, materializing the report so that sorting does not recompute it."""
    folders = {term.name: period_folder_name(term.name) for term in terms}
    return stash(report).withColumn("period", map_values("term_name", folders))


@scope()
def publish_reports(
    rows: DataFrame,
    terms: Sequence[Term],
    folder: str,
    term_names: Iterable[str] | None = None,
    dimensions: Iterable[str] = DIMENSIONS,
    with_ids: bool = True,
) -> DataFrame:
    """Compute the reports for the given terms and dimensions together, and write each with Spanish column labels.

    Each report is written to ``period=<term>/report_name=<name>``, sorted by share of cancellations. Other
    partitions are unchanged. Returns the new reports, read back with their internal column names.
    """
    terms, dimensions = select_terms(terms, term_names), validate_dimensions(dimensions)
    reports = _with_period(build_share_report(rows, terms, dimensions, with_ids), terms)
    periods = {period_folder_name(term.name): term.name for term in terms}

    def publish(dimension: str) -> DataFrame:
        name = REPORT_NAMES[dimension]
        label = CATEGORY_LABELS[dimension]
        report = reports.filter(F.col("dimension") == dimension).drop(
            "term_name", "dimension"
        )
        labels = MEASURE_LABELS | {"category": label}
        labelled = report.withColumn("report_name", F.lit(name)).withColumnsRenamed(
            labels
        )
        ordered = labelled.orderBy(
            "period", "report_name", F.desc(labels["cancelled_pct"]), label
        )
        replace_partitions(
            ordered, folder, ["period", "report_name"], product(periods, [name])
        )
        output_df = read_parquet(rows.sparkSession, folder, labelled.schema)
        return output_df.filter(
            F.col("period").isin(list(periods)) & (F.col("report_name") == name)
        ).select(
            map_values("period", periods).alias("term_name"),
            "report_name",
            F.lit(output_df.columns[0]).alias("category_label"),
            *(
                F.col(labels[column]).alias(column)
                for column in report.drop("period").columns
            ),
        )

    return reduce(DataFrame.union, map(publish, dimensions))


def write_labelled_report(
    rows: DataFrame, term: Term, dimension: str, folder: str, with_ids: bool = True
) -> DataFrame:
    """Publish a single report with :func:`publish_reports` and return it without its identifying columns."""
    published = publish_reports(
        rows, [term], folder, dimensions=[dimension], with_ids=with_ids
    )
    return published.drop("term_name", "report_name", "category_label")


@scope()
def write_reports(
    rows: DataFrame,
    terms: Sequence[Term],
    folder: str,
    term_names: Iterable[str] | None = None,
    dimensions: Iterable[str] = DIMENSIONS,
    with_ids: bool = True,
) -> DataFrame:
    """Overwrite the reports for the given terms and dimensions (all by default) in one job.

    Each report is sorted by share of cancellations. Returns all reports in the folder, read back from storage.
    """
    terms, dimensions = select_terms(terms, term_names), validate_dimensions(dimensions)
    report = build_share_report(rows, terms, dimensions, with_ids)
    if periods := [period_folder_name(term.name) for term in terms]:
        ordered = _with_period(report, terms).orderBy(
            "period", "dimension", F.desc("cancelled_pct"), "category"
        )
        replace_partitions(
            ordered, folder, ["period", "dimension"], product(periods, dimensions)
        )
    return read_parquet(rows.sparkSession, folder, report.schema)


def update_reports(
    store: Store, terms: Sequence[Term], with_ids: bool = True
) -> DataFrame:
    """Rebuild the reports affected by changes to the fixed table, and return the reports for all ``terms``.

    A changed year affects every term in which it has or had a row, regardless of calendar overlap.
    A sidecar file therefore records each year's terms and the revision the reports were built from.
    """
    sidecar_path = f"{store.reports}/_sources.json"
    sidecar = read_json_sidecar(store.spark, sidecar_path)
    settings_hash = fingerprint(list(terms), with_ids)
    lineage = sidecar["years"] if sidecar.get("settings") == settings_hash else {}
    revisions = {
        year: partition.revision for year, partition in store.fixed.state().items()
    }
    changed_years = [
        year
        for year, revision in revisions.items()
        if lineage.get(str(year), {}).get("revision") != revision
    ]

    year_terms_df = (
        filter_by_terms(store.fixed.read(changed_years), terms)
        .groupBy(YEAR)
        .agg(F.collect_set("term_name"))
    )
    terms_by_year = dict(year_terms_df.collect())
    affected_terms = set() if lineage else {term.name for term in terms}
    for removed_year in lineage.keys() - set(map(str, revisions)):
        affected_terms.update(lineage.pop(removed_year)["terms"])
    for year in changed_years:
        affected_terms.update(
            lineage.get(str(year), {}).get("terms", []), terms_by_year.get(year, [])
        )
        lineage[str(year)] = {
            "revision": revisions[year],
            "terms": sorted(terms_by_year.get(year, [])),
        }

    years = [
        year
        for year in revisions
        if affected_terms.intersection(lineage[str(year)]["terms"])
    ]
    reports = write_reports(
        store.fixed.read(years), terms, store.reports, affected_terms, with_ids=with_ids
    )
    write_note(store.spark, sidecar_path, {"settings": settings_hash, "years": lineage})
    return reports.filter(F.col("term_name").isin([term.name for term in terms]))
