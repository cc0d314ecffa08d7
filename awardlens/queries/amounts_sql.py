"""DuckDB reference SQL for the amount outlier queries."""

from awardlens.queries.common_sql import key
from awardlens.queries.corrections_sql import REVIEW_OUTCOMES
from awardlens.queries.downloads_sql import UNION_YEAR_SCHEMAS

IS_OUTLIER = "coalesce(n_obs >= 3 AND robust_z > 3.5, false)"
_REPORT_COLUMNS = """contractor, contractid::VARCHAR AS contract_id, amount, median_amount, mad, mad_scaled, abs_dev,
    robust_z, n_obs"""


def eligible(rows: str = "contract_rows", amount: str = "amounttopay") -> str:
    return f"""(SELECT *, {key("contractors")} AS contractor, {amount}::DOUBLE AS amount
        FROM {rows} WHERE {amount} >= 10000)"""


def robust_z_sql(amounts: str, partition_by: str = "contractor") -> str:
    window = f"OVER (PARTITION BY {partition_by})"
    median_sql = f"SELECT *, count(*) {window} AS n_obs, median(amount) {window} AS median_amount FROM {amounts}"
    mad_sql = f"SELECT *, abs(amount - median_amount) AS abs_dev, median(abs_dev) {window} AS mad FROM ({median_sql})"
    return f"(SELECT *, 1.4826 * mad AS mad_scaled, abs_dev / nullif(mad_scaled, 0) AS robust_z FROM ({mad_sql}))"


def _outliers_sql(amounts: str, partition_by: str = "contractor") -> str:
    return f"(SELECT * FROM {robust_z_sql(amounts, partition_by)} WHERE {IS_OUTLIER})"


AMOUNT_OUTLIERS = f"SELECT {_REPORT_COLUMNS} FROM {_outliers_sql(eligible())}"

CONTRACTOR_AMOUNT_STATS = f"""
    SELECT DISTINCT contractor, n_obs, median_amount, mad, mad_scaled FROM {robust_z_sql(eligible())} WHERE n_obs >= 3"""

OUTLIER_RUN_COUNTS = f"""
    SELECT (SELECT count(*) FROM contract_rows) AS scanned_rows,
        (SELECT count(*) FROM ({CONTRACTOR_AMOUNT_STATS})) AS contractors_with_stats,
        (SELECT count(*) FROM ({AMOUNT_OUTLIERS})) AS flagged_rows"""

RAW_TO_OUTLIERS = f"SELECT {_REPORT_COLUMNS} FROM {_outliers_sql(eligible(f'({UNION_YEAR_SCHEMAS})'))}"

_WITH_SERVICE_KEY = f"(SELECT *, {key('service')} AS service_key FROM contract_rows)"

SERVICE_AMOUNT_OUTLIERS = f"""
    SELECT service_key, grant_year, contractid, contractors, amounttopay, n_obs, median_amount, mad, robust_z
    FROM {_outliers_sql(eligible(_WITH_SERVICE_KEY), "service_key, grant_year")}"""

ZERO_MAD_SUSPECTS = f"""
    SELECT contractor, contractid, amounttopay, median_amount::DECIMAL(18, 2) AS usual_amount, n_obs,
        amount / median_amount AS ratio
    FROM {robust_z_sql(eligible())} WHERE n_obs >= 3 AND mad = 0 AND abs_dev > 0"""

_REMAINING_ROWS = "(SELECT contractor, contractid, amounttopay, amount, round_no FROM passes WHERE NOT removed)"

PEEL_OUTLIERS = f"""
    WITH RECURSIVE passes AS (
        SELECT contractor, contractid, amounttopay, amount, 0 AS round_no, NULL::DOUBLE AS median_amount,
            NULL::DOUBLE AS mad, NULL::DOUBLE AS robust_z, false AS removed
        FROM {eligible()}
        UNION ALL
        SELECT contractor, contractid, amounttopay, amount, round_no + 1, median_amount, mad, robust_z, {IS_OUTLIER}
        FROM {robust_z_sql(_REMAINING_ROWS)} QUALIFY bool_or({IS_OUTLIER}) OVER (PARTITION BY contractor))
    SELECT * EXCLUDE (amount, removed) FROM passes WHERE removed"""

OUTLIER_REVIEW_QUEUE = f"""
    SELECT contractor, contractid, contractnumber, entityname, dateofgrant, amounttopay, median_amount, robust_z
    FROM {_outliers_sql(eligible())} o
    WHERE NOT EXISTS (
        SELECT 1 FROM review_decisions d WHERE d.contractid = o.contractid AND d.normalized_contractors = o.contractor
        AND (d.verdict = 'drop' OR d.verdict IN ('ok', 'fix') AND d.amounttopay = o.amounttopay))"""

PROPOSE_THOUSANDFOLD_FIXES = f"""
    SELECT contractor AS normalized_contractors, contractid, amounttopay,
        round(amounttopay::DECIMAL(30, 2) * 0.001, 2)::DECIMAL(18, 2) AS amounttopay_new, median_amount,
        count(*) AS row_count
    FROM {_outliers_sql(eligible())}
    WHERE contractid IS NOT NULL AND contractor <> ''
        AND amounttopay BETWEEN 100 * median_amount::DECIMAL(30, 3) AND 10000 * median_amount::DECIMAL(30, 3)
    GROUP BY ALL"""

_CORRECTED_AMOUNTS = eligible(
    "(SELECT * FROM outcomes WHERE NOT dropped)", "reviewed_amount"
)

OUTLIERS_AFTER_REVIEW = f"""
    WITH outcomes AS MATERIALIZED (SELECT *, row_number() OVER () AS source_row FROM {REVIEW_OUTCOMES})
    SELECT {_REPORT_COLUMNS}, source_row IN (SELECT source_row FROM {_outliers_sql(eligible("outcomes"))}) AS flagged_before
    FROM {_outliers_sql(_CORRECTED_AMOUNTS)}"""
