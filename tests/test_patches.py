"""Test incremental corrections, which avoid a table rewrite, against applying all rules to all rows."""

import json
import re

import pytest

from awardlens.operators.spellings import add_match_keys
from awardlens.plans.cleaning import clean
from awardlens.plans.patches import CorrectedTable
from awardlens.plans.refresh import refresh_and_clean
from awardlens.plans.store import Store
from awardlens.queries import inputs
from awardlens.queries.corrections_sql import APPLY_CORRECTIONS
from awardlens.queries.downloads_sql import REFRESH_AND_CLEAN
from awardlens.schema import CONTRACTS, RAW_CONTRACTS, RULE_FILES
from awardlens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    list_data_files,
    frame,
    recorded_writes,
    count_rows_written,
    run_sql,
    collect_sorted_tuples,
    write_rules,
)


def rule_files(spark, *documents: dict):
    return frame(
        spark,
        RULE_FILES,
        [(file_no, json.dumps(rules)) for file_no, rules in enumerate(documents, 1)],
    )


def test_each_rule_file_writes_only_changed_rows_and_records_audit_trail(
    spark, tmp_path
):
    rows = [
        {"contractid": contract_id, "amounttopay": 5, "grant_year": 2024}
        for contract_id in [1, *range(1, 200)]
    ]
    table = CorrectedTable.create(frame(spark, CONTRACTS, rows), str(tmp_path))
    files_before = list_data_files(table.contracts.path)
    offsetting_fixes = [
        {"ContractId": 3, "AmountToPay_new": 9},
        {"ContractId": 3, "AmountToPay_new": 5},
    ]
    fixes = {
        "Fix": [
            {"ContractId": 1, "Service_new": "x", "AmountToPay_new": 7},
            *offsetting_fixes,
        ]
    }
    drop_rule = {"Drop": {"ContractId": 1, "AmountToPay": 5}}
    unknown_column_rule = {"Drop": {"Colour": 1}}

    assert table.apply(rule_files(spark, fixes)) == [1]
    assert (
        count_rows_written(table.contracts.path, files_before) == 2
        and table.read().filter("amounttopay = 7").count() == 2
    )
    with pytest.raises(ValueError, match="colour"):
        table.apply(rule_files(spark, fixes, drop_rule, unknown_column_rule))
    assert (
        count_rows_written(table.contracts.path, files_before) == 2
        and table.read().count() == 198
    )
    assert not [name for name in list_data_files(tmp_path) if "file_no=3" in name]

    reopened = CorrectedTable(spark, str(tmp_path))
    assert reopened.apply(rule_files(spark, fixes, drop_rule)) == []
    assert reopened.apply(rule_files(spark, fixes, {})) == [2]
    assert collect_sorted_tuples(
        reopened.trail(),
        "file_no",
        "action",
        "changed_columns",
        "amount_before",
        "amounttopay",
    ) == [
        *[(1, "fixed", ["amounttopay", "service"], 5, 7)] * 2,
        *[(2, "dropped", [], 7, 7)] * 2,
        *[(2, "restored", [], None, 7)] * 2,
    ]
    assert reopened.read().count() == 200 and files_before < list_data_files(
        table.contracts.path
    )
    with pytest.raises(FileExistsError):
        CorrectedTable.create(table.read(), str(tmp_path))


def test_incremental_corrections_match_applying_all_rules_at_once(
    spark, awkward, tmp_path
):
    table = CorrectedTable.create(
        add_match_keys(inputs.contracts(spark, awkward)), str(tmp_path)
    )
    rules = read_table(spark, awkward, "rule_files")
    assert table.apply(rules.filter("file_no = 10")) + table.apply(rules) == [
        10,
        2,
        3,
        4,
    ]
    assert_same_rows(
        collect_sorted_tuples(table.read()), run_sql(awkward, APPLY_CORRECTIONS)[1]
    )


def test_clean_writes_only_rows_affected_by_added_or_removed_rules(spark, tmp_path):
    rows = [
        {"contractid": contract_id, "grant_year": 2020 + contract_id % 3}
        for contract_id in range(300)
    ]
    store = Store(spark, str(tmp_path / "store"))
    store.load_raw(frame(spark, RAW_CONTRACTS, rows))
    unchanged_rule = {"Fix": {"ContractId": 1, "Service_new": "x"}}
    clean(
        store,
        write_rules(tmp_path / "before", unchanged_rule, {"Drop": {"ContractId": 0}}),
    )
    files_before = list_data_files(store.fixed.path)
    added_rules = {
        "Drop": {"ContractId": 2},
        "Fix": {"ContractId": 3, "DateOfGrant_new": "2020-05-06"},
    }
    with recorded_writes() as plans:
        clean(store, write_rules(tmp_path / "after", unchanged_rule, added_rules))
    assert set(re.findall(r"EqualTo\(contractid,(\d+)", "".join(plans))) == {
        "0",
        "2",
        "3",
    }
    fixed_df = (
        store.fixed.read()
        .filter("contractid < 4")
        .selectExpr("contractid", "service", "string(grant_date)")
    )
    assert collect_sorted_tuples(fixed_df) == [
        (0, None, None),
        (1, "x", None),
        (3, None, "2020-05-06"),
    ]
    assert count_rows_written(store.fixed.path, files_before) == 2


def test_refresh_handles_rule_and_data_changes_in_same_run(spark, awkward, tmp_path):
    store, rules = inputs.create_store_and_rules(spark, awkward)
    previous_rules = {
        "Drop": {"EntityId": 1, "Service": "Obras"},
        "Fix": {"AmountToPay": 20000, "EntityId_new": 9},
    }
    clean(store, write_rules(tmp_path, previous_rules))
    refresh_and_clean(store, *inputs.read_runs_and_pages(spark, awkward), rules)
    assert_same_rows(
        collect_sorted_tuples(store.cleaned()), run_sql(awkward, REFRESH_AND_CLEAN)[1]
    )
