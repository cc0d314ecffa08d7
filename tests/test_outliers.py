"""Test outlier detection, its output files and the approximate statistics."""

from bisect import bisect_left, bisect_right

import pytest

from awardlens.operators.outliers import OutlierConfig
from awardlens.operators.peeling import find_outliers_iteratively
from awardlens.operators.spellings import add_match_keys
from awardlens.plans.outliers import find_outliers, write_fix_proposals
from awardlens.plans.stages import write_fixed
from awardlens.queries import amounts
from awardlens.queries.common_sql import key
from awardlens.schema import CONTRACTS
from tests.support import (
    frame,
    read_in_file_order,
    run_sql,
    collect_sorted_tuples,
    values,
)

AMOUNTS = {
    "high": [10000, 20000, 30000, 40000, 75_000_005],
    "low": [10000, 1_000_000, 1_010_000, 1_020_000, 1_030_000],
    "calm": [10000, 20000, 30000, 40000],
    "flat": [20000, 20000, 20000, 9_000_000],
    "few": [9999, 15000, 5_000_000],
}


def contracts(spark, amounts_by_contractor: dict[str, list]):
    rows = [
        {
            "contractid": i,
            "contractors": name,
            "amounttopay": amount,
            "grant_year": 2024,
        }
        for name, contractor_amounts in amounts_by_contractor.items()
        for i, amount in enumerate(contractor_amounts)
    ]
    return frame(spark, CONTRACTS, rows)


def test_find_outliers_writes_stats_and_sorted_outliers(spark, tmp_path):
    result = find_outliers(contracts(spark, AMOUNTS), str(tmp_path))
    assert collect_sorted_tuples(
        result.stats, "contractor", "n_obs", "median_amount", "mad"
    ) == [
        ("calm", 4, 25000, 10000),
        ("flat", 4, 20000, 0),
        ("high", 5, 30000, 10000),
        ("low", 5, 1_010_000, 10000),
    ]
    flagged = read_in_file_order(tmp_path / "flagged")
    assert flagged["contractor"].to_pylist() == ["high", "low"]
    assert flagged["robust_z"].to_pylist() == pytest.approx([5056.6576, 67.4491])
    assert collect_sorted_tuples(result.counts) == [(21, 4, 2)]


def test_fix_proposals_can_be_applied_as_correction_rules(spark, tmp_path):
    df = add_match_keys(contracts(spark, AMOUNTS))
    write_fix_proposals(df, str(tmp_path / "rules"))
    fixed_df = write_fixed(df, str(tmp_path / "rules"), str(tmp_path / "fixed"))
    assert list(map(str, values(fixed_df.exceptAll(df), "amounttopay"))) == ["75000.01"]


@pytest.mark.parametrize("group_limit", [5, 1000])
def test_iterative_detection_finds_masked_outliers(spark, group_limit):
    masked_amounts = [10000, 10100, 10200, 10300, 10400, 11300, 10**6, 10**7, 10**8]
    outliers_df = find_outliers_iteratively(
        contracts(spark, AMOUNTS | {"masked": masked_amounts}),
        OutlierConfig(group_limit=group_limit),
    )
    assert collect_sorted_tuples(
        outliers_df, "contractor", "round_no", "amounttopay", "median_amount", "mad"
    ) == [
        ("high", 1, 75_000_005, 30000, 10000),
        ("low", 1, 10000, 1_010_000, 10000),
        *(("masked", 1, amount, 10400, 400) for amount in masked_amounts[-3:]),
        ("masked", 2, 11300, 10250, 150),
    ]


def test_iterative_detection_is_not_quadratic_at_group_limit(spark):
    amount_expr = "cast(if(id = 0, 1e9, 10000 + id) AS decimal(18,2)) AS amounttopay"
    df = spark.range(100_000).selectExpr(
        "id AS contractid", "'Acme' AS contractors", amount_expr
    )
    assert collect_sorted_tuples(
        find_outliers_iteratively(df), "contractid", "round_no"
    ) == [(0, 1)]


def is_within_rank_error(
    value: float, sorted_values: list[float], quantile: float, error: float
) -> bool:
    num_below = bisect_left(sorted_values, value)
    num_above = len(sorted_values) - bisect_right(sorted_values, value)
    return num_below <= (quantile + error) * len(sorted_values) and num_above <= (
        1 - quantile + error
    ) * len(sorted_values)


def test_approx_stats_are_within_rank_error(spark, any_register):
    sql = f"""SELECT {key("contractors")}, list_sort(list(amounttopay::DOUBLE)) FROM contract_rows
        WHERE amounttopay >= 10000 GROUP BY ALL HAVING count(*) >= 3"""
    amounts_by_contractor = dict(run_sql(any_register, sql)[1])
    stats = collect_sorted_tuples(amounts.approx_contractor_stats(spark, any_register))
    assert [row[:2] for row in stats] == sorted(
        (name, len(contractor_amounts))
        for name, contractor_amounts in amounts_by_contractor.items()
    )
    for name, _, median, mad, scaled_mad in stats:
        assert is_within_rank_error(median, amounts_by_contractor[name], 0.5, 0.002)
        assert is_within_rank_error(
            mad,
            sorted(abs(amount - median) for amount in amounts_by_contractor[name]),
            0.5,
            0.002,
        )
        assert scaled_mad == 1.4826 * mad


def test_approx_quantiles_are_within_rank_error(spark, any_register):
    sql = f"""SELECT (grant_year, {key("servicegroup")}), list_sort(list(amounttopay::DOUBLE)) FROM contract_rows
        WHERE amounttopay IS NOT NULL GROUP BY ALL"""
    amounts_by_group = dict(run_sql(any_register, sql)[1])
    for year, group, count, below_floor, *estimates in collect_sorted_tuples(
        amounts.approx_amount_quantiles(spark, any_register)
    ):
        group_amounts = amounts_by_group.pop((year, group))
        assert (count, below_floor) == (
            len(group_amounts),
            bisect_left(group_amounts, 10000),
        )
        assert all(
            is_within_rank_error(value, group_amounts, quantile, 0.001)
            for value, quantile in zip(estimates, (0.5, 0.9, 0.99))
        )
    assert not amounts_by_group
