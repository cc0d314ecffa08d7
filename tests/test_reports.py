"""Test share reports and their output directory layout."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from awardlens.operators.shares import build_share_report
from awardlens.operators.spending import compute_market_concentration
from awardlens.operators.terms import GOVERNOR_TERMS, Term, sort_terms
from awardlens.plans.reports import (
    period_folder_name,
    publish_reports,
    write_labelled_report,
    write_reports,
)
from awardlens.queries import reports
from awardlens.queries.common_sql import (
    unpivot_dimensions_sql,
    join_terms_sql,
    key,
    sum_amount_sql,
)
from awardlens.schema import CONTRACTS
from awardlens.sources.tables import read_table
from tests.support import (
    list_data_files,
    frame,
    read_in_file_order,
    get_physical_plan,
    recorded_writes,
    run_sql,
    collect_sorted_tuples,
)

TERM = Term("Año (1)", date(2025, 1, 2), date(2025, 12, 31))
EARLIER_TERM = Term("before", date(2024, 1, 1), date(2025, 1, 1))
COLUMNS = ("contractid", "service", "dateofgrant", "cancellationdate", "amounttopay")
ROWS = [
    (1, "A", datetime(2025, 1, 2), None, 100),
    (1, "A", datetime(2025, 3, 1), datetime(2025, 4, 1), 50),
    (1, "B", datetime(2025, 3, 1), None, 50),
    (2, "B", datetime(2025, 12, 31, 23, 59), None, 200),
    (3, None, datetime(2025, 6, 1), datetime(2025, 7, 1), 100),
    (10, "B", datetime(2025, 6, 1), None, None),
    (None, "C", datetime(2025, 6, 1), None, 999),
    (5, "A", datetime(2025, 1, 1, 23, 59), None, 777),
]
EXPECTED_REPORT = [
    ("A", 500, 2, 4, 150, 30, 1, 50, ["1"], 1, 25, ["1"]),
    ("B", 500, 2, 4, 250, 50, 0, 0, [], 3, 75, ["1", "10", "2"]),
    ("C", 500, 2, 4, 0, 0, 0, 0, [], 0, 0, []),
]


@pytest.fixture
def rows(spark):
    return frame(spark, CONTRACTS, [dict(zip(COLUMNS, row)) for row in ROWS])


def test_published_report_has_spanish_labels(rows, tmp_path):
    assert (
        collect_sorted_tuples(
            write_labelled_report(rows, TERM, "Service", str(tmp_path))
        )
        == EXPECTED_REPORT
    )
    report_table = read_in_file_order(
        tmp_path
        / f"period={period_folder_name(TERM.name)}"
        / "report_name=Combined_by_Service"
    )
    assert report_table.column_names[:2] == ["Servicio", "All_CuantíaEnContratos"]
    assert report_table["% Contratos Cancelados"].to_pylist() == [50, 0, 0]


def test_publish_reports_aggregates_once_and_preserves_empty_report_schemas(
    rows, tmp_path
):
    with recorded_writes() as plans:
        published_df = publish_reports(rows, [EARLIER_TERM, TERM], str(tmp_path))
    assert sum("collect_list" in plan for plan in plans) == 1
    assert collect_sorted_tuples(
        published_df.groupBy("term_name", "category_label").count()
    ) == [
        (TERM.name, "Servicio", 3),
        ("before", "Servicio", 1),
    ]
    first_columns = sorted(
        read_in_file_order(report_dir).column_names[0]
        for report_dir in tmp_path.glob("period=*/report_name=*")
    )
    assert first_columns == sorted(["Contratista", "Entidad", "Servicio"] * 2)
    files_before = list_data_files(tmp_path)
    publish_reports(rows, [EARLIER_TERM, TERM], str(tmp_path), ["before"], ["service"])
    assert len(files_before - list_data_files(tmp_path)) == 1


def test_skewed_category_lists_all_ids_in_lexicographic_order(spark):
    contracts_df = spark.range(-500, 60_000, numPartitions=5).selectExpr(
        "id AS contractid",
        "if(id % 3 = 0, 'large', string(id % 1000)) AS service",
        "timestamp_ntz'2025-06-01' AS dateofgrant",
        "if(id % 2 = 0, timestamp_ntz'2025-07-01', NULL) AS cancellationdate",
        "1.00 AS amounttopay",
    )
    report_row = (
        build_share_report(contracts_df, [TERM], ["service"])
        .filter("category = 'large'")
        .first()
    )
    assert report_row.contract_ids == sorted(map(str, range(-498, 60_000, 3)))
    assert report_row.cancelled_ids == sorted(map(str, range(-498, 60_000, 6)))


def test_report_without_ids_skips_collect_list(rows):
    report_df = build_share_report(rows, [TERM], ["service"], with_ids=False).drop(
        "term_name", "dimension"
    )
    assert collect_sorted_tuples(report_df) == [
        tuple(value for value in row if not isinstance(value, list))
        for row in EXPECTED_REPORT
    ]
    assert "collect_list" not in get_physical_plan(report_df)


def test_unknown_terms_and_dimensions_are_rejected_before_writing(rows, tmp_path):
    with pytest.raises(ValueError, match="servicegroup"):
        write_reports(rows, [TERM], str(tmp_path), dimensions=["servicegroup"])
    with pytest.raises(ValueError, match="Unknown terms: other"):
        write_reports(rows, [TERM], str(tmp_path), ["other"])
    with pytest.raises(ValueError, match="overlap"):
        sort_terms([TERM, *GOVERNOR_TERMS])
    assert not list_data_files(tmp_path)


def test_overwrites_only_selected_reports_even_with_empty_input(rows, tmp_path):
    write_reports(rows, [EARLIER_TERM, TERM], str(tmp_path))
    remaining_df = write_reports(
        rows.limit(0), [EARLIER_TERM, TERM], str(tmp_path), [TERM.name], ["service"]
    )
    assert collect_sorted_tuples(
        remaining_df, "term_name", "dimension", "category", "amount"
    ) == [("before", "service", "A", 777)]


@pytest.mark.parametrize("dimensions", [["service"], ["service", "entityname"]])
def test_written_reports_are_sorted_by_cancellation_share(
    spark, data_root, tmp_path, dimensions
):
    contracts_df = read_table(spark, f"{data_root}/sf0.01", "contract_rows")
    write_reports(
        contracts_df,
        GOVERNOR_TERMS[-len(dimensions) :],
        str(tmp_path),
        dimensions=dimensions,
    )
    publish_reports(
        contracts_df,
        GOVERNOR_TERMS[-len(dimensions) :],
        str(tmp_path / "published"),
        dimensions=dimensions,
    )
    report_dirs = list(tmp_path.rglob("period=*/*=*"))
    assert len(report_dirs) == 2 * len(dimensions) ** 2
    for report_dir in report_dirs:
        column = (
            "cancelled_pct"
            if report_dir.name.startswith("dimension")
            else "% Contratos Cancelados"
        )
        shares = read_in_file_order(report_dir)[column].to_pylist()
        assert shares == sorted(shares, reverse=True) and shares[0] > shares[-1]


@pytest.mark.parametrize("group_limit", [2, 1000])
def test_contractors_for_half_counts_ties_exactly(spark, group_limit):
    totals_by_service = {
        "a": [5, 3, 2],
        "b": [1] * 7,
        "c": [1] * 8,
        "d": [0.03, 0.02, 0.02, -4],
        "e": [1000, 1000.01, 999.99, 1000],
    }
    contracts = [
        {
            "contractid": 1,
            "service": service,
            "contractors": str(i),
            "amounttopay": total,
        }
        for service, totals in totals_by_service.items()
        for i, total in enumerate(totals)
    ]
    contracts_df = frame(spark, CONTRACTS, contracts).withColumn(
        "dateofgrant", F.lit(TERM.date_from).cast("timestamp_ntz")
    )
    actual = dict(
        collect_sorted_tuples(
            compute_market_concentration(contracts_df, [TERM], group_limit),
            "service_key",
            "contractors_for_half",
        )
    )
    assert actual == {"a": 1, "b": 4, "c": 4, "d": 2, "e": 2}


def test_approximate_counts_are_close_to_exact_counts(spark, any_register):
    sql = f"""SELECT term_name, dimension, category, {sum_amount_sql()}, count(DISTINCT contractid),
            count(DISTINCT nullif({key("contractors")}, ''))
        FROM {unpivot_dimensions_sql(join_terms_sql())}
        WHERE contractid IS NOT NULL AND category IS NOT NULL AND dimension <> 'contractors' GROUP BY ALL"""
    exact_rows = sorted(run_sql(any_register, sql)[1])
    for approx_row, exact_row in zip(
        collect_sorted_tuples(reports.approx_share_counts(spark, any_register)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.03, abs=1)
