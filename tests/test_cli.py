"""End-to-end CLI tests, from importing yearly files to publishing reports."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from awardlens.cli import main
from awardlens.plans.reports import period_folder_name
from awardlens.sources.landing import land_pages
from tests.support import (
    fetch_pages,
    fetch_runs,
    read_in_file_order,
    page,
    record,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("as_stream", [False, True])
def test_pipeline_runs_end_to_end(spark, tmp_path, capsys, as_stream):
    dir_names = ("store", "files", "rules", "landing", "runs")
    store_dir, input_dir, rules_dir, landing_dir, runs_dir = (
        str(tmp_path / name) for name in dir_names
    )
    year_data = {
        "ContractId": [1, 2, 3, 4],
        "Contractors": ['[{"Name": "Acme"}]', '{"name": "Acme"}', "ACME", "Acme"],
        "DateOfGrant": [1709524800000] * 4,
        "AmountToPay": [10000.0, 20000.0, 30000.0, 25_000_000.0],
        "FundId": [7, None, None, None],
    }
    (tmp_path / "files").mkdir()
    pq.write_table(pa.table(year_data), f"{input_dir}/contracts_2024.parquet")
    fetch_runs(spark, {"fetch_id": 1}).write.parquet(runs_dir)
    land_pages(
        fetch_pages(
            spark,
            page(1, 1, 1, record(5, "2024-05-05", Contractors="acme", AmountToPay=5)),
        ),
        landing_dir,
    )

    main(["import", store_dir, input_dir])
    main(["clean", store_dir, "--no-rules"])
    main(["outliers", store_dir, "--propose", rules_dir])
    checkpoint_args = (
        ["--checkpoint", str(tmp_path / "checkpoint")] if as_stream else []
    )
    main(
        [
            "refresh",
            store_dir,
            "--landing",
            landing_dir,
            "--runs",
            runs_dir,
            "--rules",
            rules_dir,
            *checkpoint_args,
        ]
    )
    if not as_stream:
        main(["compact", store_dir])
    main(["export", store_dir, f"{tmp_path}/fixed"])
    main(["report", store_dir, "--no-ids"])
    main(
        [
            "report",
            store_dir,
            "--terms",
            "Pierluisi",
            "--dimensions",
            "Contractors",
            "--publish",
            str(tmp_path / "out"),
        ]
    )

    report_dir = (
        tmp_path
        / "out"
        / f"period={period_folder_name('Pierluisi')}"
        / "report_name=Combined_by_Contractors"
    )
    (row,) = read_in_file_order(report_dir).to_pylist()
    assert (row["Contratista"], row["Cuantía Total"], row["Contratos Unicos"]) == (
        "Acme",
        85005,
        5,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/fixed").filter("contractid = 1"), "fundid"
    ) == [(7,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{store_dir}/reports"), "term_name", "amount"
    ) == [("Pierluisi", 85005)]
    metrics = json.loads(Path(store_dir, "outliers", "_last_run.json").read_text())
    assert metrics == {
        "scanned_rows": 4,
        "contractors_with_stats": 1,
        "flagged_rows": 1,
    }
    main(["unused", store_dir, "--keep", "1"])
    assert as_stream or f"{store_dir}/fixed/" in capsys.readouterr().out


def test_search_outlier_changes_and_versioned_export(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for amounts in ([1e4], [1e4, 2e4, 3e4, 9e6]):
        year_data = {
            "Contractors": ["Acme Builders"] * len(amounts),
            "AmountToPay": amounts,
        }
        pq.write_table(pa.table(year_data), input_dir / "contracts_2024.parquet")
        main(["import", store_dir, str(input_dir)])
    main(["clean", store_dir, "--no-rules"])
    pagination = {
        name: pa.array([value], pa.int32())
        for name, value in [("start_row", 3), ("page_length", 5)]
    }
    pq.write_table(
        pa.table({"request_id": [1], "contractorname": ["E BUILD"], **pagination}),
        tmp_path / "requests",
    )
    main(["search", store_dir, f"{tmp_path}/requests", f"{tmp_path}/found"])
    main(["outliers", store_dir, "--changes", f"{tmp_path}/flags"])
    main(["export", store_dir, f"{tmp_path}/first", "--table", "raw", "--version", "1"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/found"), "hit_no", "amounttopay"
    ) == [(4, 9_000_000)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/flags"), "status", "amounttopay"
    ) == [("new", 9_000_000)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/first"), "amounttopay", "grant_year"
    ) == [(10_000, 2024)]


@pytest.mark.parametrize("job", [["clean", "--no-rules"], ["outliers"], ["report"]])
def test_job_raises_when_store_has_no_tables(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="No years"):
        main([*job, str(tmp_path)])
