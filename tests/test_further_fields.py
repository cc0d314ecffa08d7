"""Test schema evolution: column naming and type inference for extra fields. All records are synthetic."""

from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from awardlens.operators.further import (
    KNOWN_FIELDS,
    unpivot_extra_fields,
    infer_field_kinds,
    register,
    widen_kinds,
)
from awardlens.plans.cleaning import clean
from awardlens.plans.ingest import (
    import_yearly_files,
    ingest_typed,
    read_yearly_files,
    get_typed_records_table,
)
from awardlens.plans.refresh import refresh_and_clean, refresh_raw
from awardlens.plans.store import Store
from awardlens.schema import KEYED_CONTRACTS
from tests.support import (
    list_data_files,
    fetch_pages,
    fetch_runs,
    page,
    record,
    count_rows_written,
    collect_sorted_tuples,
    write_rules,
)

FIELD_TYPES = ("unknown", "boolean", "bigint", "double", "string")


def make_raw_page(fetch_id: int, *records: str) -> dict:
    return {
        "fetch_id": fetch_id,
        "page_no": 1,
        "body": f'{{"data": [{", ".join(records)}]}}',
    }


def yearly_files(directory, **columns_by_file: dict) -> str:
    directory.mkdir()
    for name, columns in columns_by_file.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")
    return str(directory)


def test_type_widening_is_order_independent():
    for first, second, third in permutations(FIELD_TYPES * 2, 3):
        assert widen_kinds(widen_kinds(first, second), third) == widen_kinds(
            third, second, first
        )


@given(
    st.lists(
        st.lists(
            st.text("aA._2ſs")
            | st.sampled_from(["FUNDID", "service", "source_service"])
        ),
        max_size=3,
    )
)
def test_registered_fields_get_unique_stable_column_names(batches):
    fields = KNOWN_FIELDS
    for names in batches:
        previous_fields, fields = fields, register(
            fields, dict.fromkeys(names, "string"), fixed=KNOWN_FIELDS
        )
        assert fields.items() >= previous_fields.items() and fields.keys() >= set(names)
    columns = {field.column.upper() for field in fields.values()}
    assert len(columns) == len(fields) and not columns & {
        name.upper() for name in KEYED_CONTRACTS.names
    }


def test_field_types_are_inferred_from_json_literals(spark):
    first = r"""{"flag": true, "quoted": "true", "id": -7, "code" : "7", "rate": 2, "whole": 2.0, "power": 1e2,
        "huge": 9223372036854775808, "nested": {"a": "x:", "a": "\": \""}, "mixed": true, "never": null, "a:": 1}"""
    second = '{"rate": 2.5, "mixed": 1, "id": null, "list": [1], "empty": "", "vast": 1e999, "Service": 5}'
    pages = fetch_pages(
        spark,
        make_raw_page(1, first),
        make_raw_page(2, '"{\\"no\\": 1}"', second),
        {"body": "{"},
    )
    assert infer_field_kinds(pages) == {
        "flag": "boolean",
        "never": "unknown",
        **dict.fromkeys(["id", "a:"], "bigint"),
        **dict.fromkeys(["rate", "whole", "power", "huge", "vast"], "double"),
        **dict.fromkeys(
            ["quoted", "code", "nested", "mixed", "list", "empty"], "string"
        ),
    }


def test_type_widening_across_runs_preserves_original_numeric_text(spark, tmp_path):
    runs = fetch_runs(
        spark, *({"fetch_id": i, "grant_year": 2020 + i} for i in (1, 2, 3))
    )

    def ingest(fetch_id: int, record_json: str) -> list[tuple]:
        ingest_typed(
            fetch_pages(spark, make_raw_page(fetch_id, record_json)),
            runs,
            str(tmp_path),
        )
        typed_records = get_typed_records_table(spark, str(tmp_path))
        unpivoted_rows = collect_sorted_tuples(
            unpivot_extra_fields(
                typed_records.table.read(), typed_records.fields, "grant_year"
            )
        )
        return [
            tuple(value for value in row if value is not None) for row in unpivoted_rows
        ]

    assert ingest(1, '{"Rate": 2, "Open": null}') == [(2021, "Rate", "bigint", 2)]
    files_before = list_data_files(tmp_path)
    assert ingest(2, '{"Rate": 2.50, "Open": 1}') == [
        (2021, "Rate", "double", 2.0),
        (2022, "Open", "bigint", 1),
        (2022, "Rate", "double", 2.5),
    ]
    assert count_rows_written(tmp_path, files_before) == 1
    assert [row[3] for row in ingest(3, '{"Rate": false}')] == ["2", 1, "2.50", "false"]


def test_colliding_fields_keep_their_values_and_are_addressable_by_rules(
    spark, tmp_path
):
    columns = {"ContractId": [1], "Ref.No": ["one"], "Rate": [2], "Origin": ["early"]}
    input_dir = yearly_files(
        tmp_path / "years", c_2022=columns, c_2023={"ContractId": [2], "RATE": [2.5]}
    )
    assert dict(read_yearly_files(spark, input_dir).rows.dtypes)["rate"] == "double"
    store = Store(spark, str(tmp_path / "store"))
    import_yearly_files(store, input_dir)
    clean(store)

    fields = {
        "Ref.No": "one",
        "Ref_No": "two",
        "FUNDID": 5,
        "FundId": 7,
        "Raw_Contractors": True,
        "Rate": 3,
    }
    pages = fetch_pages(spark, page(1, 1, 1, record(3, "2024-09-01", **fields)))
    fixes = [
        {"Ref_No": "two", "REF.NO_new": "uno"},
        {"raw_contractors": True, "Rate": 3, "fundid_2_new": 6},
    ]
    refresh_and_clean(
        store,
        fetch_runs(spark, {"fetch_id": 1}),
        pages,
        write_rules(tmp_path / "rules", {"Fix": fixes}),
    )
    columns = (store.intake.fields[name].column for name in [*fields, "Origin"])
    assert collect_sorted_tuples(store.fixed.read(), "contractid", *columns) == [
        (1, "one", None, None, None, None, 2.0, "early"),
        (2, None, None, None, None, None, 2.5, None),
        (3, "uno", "two", 6, 7, True, 3.0, None),
    ]


def test_clean_updates_existing_years_when_field_widens_to_string(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    runs = fetch_runs(spark, {"fetch_id": 1, "grant_year": 2023}, {"fetch_id": 2})
    refresh_and_clean(
        store, runs, fetch_pages(spark, make_raw_page(1, '{"Rate": 1.10}'))
    )
    refresh_raw(store, runs, fetch_pages(spark, make_raw_page(2, '{"Rate": "none"}')))
    assert collect_sorted_tuples(store.fixed.read(), "rate") == [("1.1",)]
    clean(store)
    assert collect_sorted_tuples(store.fixed.read(), "rate") == [("1.10",), ("none",)]


def test_exceeding_max_fields_fails_refresh_without_modifying_store(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_fields=5)
    pages = fetch_pages(spark, page(1, 1, 1, {f"id{i}": i for i in range(50)}))
    with pytest.raises(ValueError, match="more than 5 further fields"):
        refresh_raw(store, fetch_runs(spark, {"fetch_id": 1}), pages)
    assert store.catalog.version == 0
