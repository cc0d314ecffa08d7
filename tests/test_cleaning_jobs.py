"""Tests for the cleaning jobs: output, metrics, input validation and failure recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from awardlens.operators.shares import compute_term_totals
from awardlens.operators.terms import Term
from awardlens.plans import stages
from awardlens.plans.cleaning import CleaningOptions, clean
from awardlens.plans.store import Store
from awardlens.queries.cleaning import recover_free_text_dates
from awardlens.schema import RAW_CONTRACTS
from awardlens.sources.versioned import VersionedTable
from tests.support import (
    list_data_files,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
    values,
    write_rules,
)

RAW = [
    {
        "contractid": 1,
        "contractors": '[{"Name": "Acme"}]',
        "dateofgrant": "/Date(1709524800000)/",
        "grant_year": 2024,
    },
    {
        "contractid": 2,
        "contractors": "Acme",
        "dateofgrant": "2024-05-06T00:00:00",
        "grant_year": 2024,
    },
    {
        "contractid": 3,
        "contractors": '"ACME"',
        "dateofgrant": "May 7, 2024",
        "grant_year": 2024,
    },
    {
        "contractid": 4,
        "contractors": "ACME",
        "dateofgrant": "1/2/2025",
        "grant_year": 2025,
    },
]


@pytest.fixture
def raw(spark):
    return frame(spark, RAW_CONTRACTS, RAW).coalesce(1)


@pytest.fixture
def store(spark, raw, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.load_raw(raw)
    return store


def test_normalize_skips_missing_columns_and_passes_others_through(raw, tmp_path):
    df = raw.selectExpr(
        "dateofgrant AS DateOfGrant", "contractid AS FundId", "grant_year"
    )
    normalized_df, metrics = stages.write_normalized(df, str(tmp_path), years=[2025])
    assert normalized_df.columns == df.columns
    assert collect_sorted_tuples(normalized_df) == [(datetime(2025, 1, 2), 4, 2025)]
    assert metrics == {"rows": 1, "dateofgrant": 1}


def test_columns_with_arbitrary_names_pass_through_all_stages(raw, tmp_path):
    extra_cols = ["raw_contractors", "Raw_DateOfGrant", "Ref.No", "odd `name`"]
    df = raw.select("*", *(F.lit(name).alias(name) for name in extra_cols))
    normalized_df = stages.write_normalized(df, f"{tmp_path}/normalized").rows
    merged_df = stages.write_merged(normalized_df, f"{tmp_path}/merged").rows
    rules_dir = write_rules(
        tmp_path / "rules", {"Drop": {"ContractId": 4, "ref.no": "Ref.No"}}
    )
    fixed_df = stages.write_fixed(merged_df, rules_dir, f"{tmp_path}/fixed")
    assert [[row[name] for name in extra_cols] for row in fixed_df.collect()] == [
        extra_cols
    ] * 3


def test_empty_input_writes_table_with_full_schema(spark, raw, tmp_path):
    stages.write_normalized(raw.limit(0), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).columns == RAW_CONTRACTS.names
    assert values(stages.write_normalized(raw, str(tmp_path)).rows, "grant_year") == [
        2024,
        2024,
        2024,
        2025,
    ]


def test_stage_raises_on_missing_input_year(raw, tmp_path):
    with pytest.raises(FileNotFoundError, match="1999"):
        stages.write_merged(raw, str(tmp_path), years=[2024, 1999])


@pytest.mark.parametrize(
    ("job", "years"),
    [
        (stages.write_normalized, None),
        (stages.write_normalized, [2025]),
        (stages.write_keyed, None),
        (stages.write_merged, [2025]),
        (stages.write_canonical_spellings, None),
    ],
)
def test_empty_input_partition_clears_output_partition(
    spark, store, tmp_path, job, years
):
    output_path = str(tmp_path / "output")
    job(store.raw.read(), output_path)
    store.raw.clear([2025])
    job(store.raw.read([2025]), output_path, years)
    assert set(values(spark.read.parquet(output_path), "grant_year")) == {2024}


def test_write_fixed_overwrites_partition_when_all_rows_are_dropped(raw, tmp_path):
    stages.write_fixed(raw, write_rules(tmp_path / "none", {}), str(tmp_path / "fixed"))
    rules_dir = write_rules(tmp_path / "drop", {"Drop": {"ContractId": 4}})
    fixed_df = stages.write_fixed(raw, rules_dir, str(tmp_path / "fixed"))
    assert values(fixed_df, "contractid") == [1, 2, 3]


def test_clean_reports_changes_and_rerun_is_noop(store):
    report = clean(store)
    assert values(store.cleaned(), "contractors") == ["ACME", "Acme", "Acme", "Acme"]
    assert (
        report.changed_cells["dateofgrant"],
        report.changed_cells["contractors"],
    ) == (2, 2)
    assert report.merged_names["contractors"] == {
        "name_keys": 2,
        "contested_keys": 1,
        "rows_updated": 1,
    }
    files_before = list_data_files(store.root)
    assert clean(store).years == {}
    assert list_data_files(store.root) == files_before


def test_term_filter_is_pushed_down_to_fixed_table_scan(store):
    clean(store, options=CleaningOptions(free_text=True))
    totals_df = compute_term_totals(
        store.fixed.read(), [Term("May", date(2024, 5, 1), date(2024, 5, 31))]
    )
    assert values(totals_df, "row_count") == [2]
    assert "GreaterThanOrEqual(grant_date,2024-05-01)" in get_physical_plan(totals_df)


def test_invalid_input_fails_before_writing(spark, store, raw, tmp_path):
    with pytest.raises(FileNotFoundError, match="2023"):
        clean(store, years=[2023, 2024])
    with pytest.raises(ValueError, match="colour"):
        clean(store, write_rules(tmp_path / "rules", {"Drop": {"Colour": 1}}))
    with pytest.raises(KeyError, match="entityname, service"):
        store.load_raw(raw.drop("service", "entityname"))
    assert store.catalog.version == 1 and not list_data_files(store.merged.path)


def test_new_rules_for_one_year_rewrite_only_its_fixed_partition(store, tmp_path):
    clean(store)
    files_before = list_data_files(store.root)
    report = clean(
        store,
        write_rules(tmp_path / "rules", {"Drop": {"normalized_Contractors": "acme"}}),
        [2025],
    )
    assert report.years == {"fixed": [2025]}
    assert values(store.cleaned(), "contractid") == [1, 2, 3]
    changed_files = [
        path
        for path in files_before ^ list_data_files(store.root)
        if not path.startswith("_rules/")
    ]
    assert changed_files and all(
        path.startswith("fixed/") and "/grant_year=2025/" in path
        for path in changed_files
    )


def test_resume_reruns_partial_stage_and_skips_completed_stage(store, monkeypatch):
    original_replace = VersionedTable.replace

    def fail_after_partial_write(table, df, partitions=()):
        if table.name != "merged":
            return original_replace(table, df, partitions)
        original_replace(table, df.filter("contractid = 1"), partitions)
        raise InterruptedError

    options = CleaningOptions(keep_normalized=True)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace", fail_after_partial_write)
        clean(store, options=options)
    assert clean(store, options=options).years == {
        "merged": [2024, 2025],
        "fixed": [2024, 2025],
    }
    assert values(store.cleaned(), "contractid") == [1, 2, 3, 4]


def test_recovered_dates_match_strptime(spark, any_register, empty):
    def parse_date(text: str) -> datetime | None:
        for date_format in ("%b %d, %Y", "%d-%b-%Y %I:%M %p", "%Y.%m.%d", "%Y-%m-%d"):
            try:
                return datetime.strptime(text.strip(), date_format)
            except ValueError:
                continue
        return None

    actual = collect_sorted_tuples(
        recover_free_text_dates(spark, any_register),
        "raw_value",
        "recovered_at",
        "is_recovered",
    )
    assert actual == [
        (text, parse_date(text), parse_date(text) is not None) for text, _, _ in actual
    ]
    assert any(is_recovered for _, _, is_recovered in actual) == (any_register != empty)
