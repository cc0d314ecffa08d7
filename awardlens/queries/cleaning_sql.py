"""DuckDB reference SQL for the cleaning queries."""

from awardlens.queries.common_sql import (
    ISO_PATTERN,
    key,
    label,
    merged,
    sum_amount_sql,
    normalized,
    unpivot_sql,
    timestamp,
    extract_epoch_sql,
)
from awardlens.queries.corrections_sql import corrected
from awardlens.schema import DATE_COLUMNS


def cleaned(rows: str = "raw_contracts") -> str:
    return corrected(merged(normalized(rows)))


NORMALIZE_CONTRACTS = f"SELECT * FROM {normalized()}"

_DATE_CELLS = f"""(
    SELECT grant_year, column_name, raw_value, {timestamp("raw_value")} AS moment,
        regexp_extract(raw_value, '^{ISO_PATTERN}$', 4) AS zone_text,
        coalesce(replace(strftime(moment, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
            || replace(zone_text, 'Z', '+00:00'), raw_value) AS iso_text
    FROM {unpivot_sql("raw_contracts", DATE_COLUMNS, "column_name", "raw_value")})"""

ISO_DATE_VALUES = f"""
    SELECT raw_value,
        CASE WHEN moment IS NULL THEN 'unreadable'
            WHEN abs({extract_epoch_sql("raw_value")}) > 1000000000000 THEN 'epoch_ms'
            WHEN starts_with(raw_value, '/Date(') THEN 'epoch_s'
            WHEN NOT contains(raw_value, '/') THEN 'iso'
            WHEN try_strptime(raw_value, '%m/%d/%Y') IS NULL THEN 'day_first'
            ELSE 'month_first' END AS date_form,
        iso_text, count(*) AS cells
    FROM {_DATE_CELLS} WHERE raw_value IS NOT NULL GROUP BY ALL"""

NORMALIZATION_CHANGE_COUNTS = f"""
    SELECT grant_year, column_name, count(*) AS total_rows,
        count(*) FILTER (new_text IS DISTINCT FROM raw_value) AS changed_rows,
        count(raw_value) FILTER (is_null) AS nulled_rows
    FROM (SELECT grant_year, column_name, raw_value, iso_text AS new_text, moment IS NULL AS is_null
          FROM {_DATE_CELLS}
          UNION ALL
          SELECT grant_year, 'contractors', contractors, {label("contractors")} AS flat, flat IS NULL
          FROM raw_contracts)
    GROUP BY ALL"""

REPAIR_EPOCH_UNITS = """
    SELECT contractid, grant_year, e.dateofgrant AS raw_epoch, epoch_ms(e.dateofgrant) AS dateofgrant
    FROM early_contracts e
    WHERE CASE WHEN e.dateofgrant BETWEEN -1000000000000 AND 1000000000000
        THEN year(epoch_ms(e.dateofgrant)) = grant_year AND year(epoch_ms(e.dateofgrant * 1000)) <> grant_year END"""

VALIDATE_RAW_CONTRACTS = f"""
    SELECT * FROM (
        SELECT *, list_filter([
            CASE WHEN contractid IS NULL THEN 'no_id' END,
            CASE WHEN amounttopay IS NULL THEN 'no_amount' END,
            CASE WHEN {key(label("contractors"))} = '' THEN 'no_contractor' END,
            CASE WHEN {timestamp("dateofgrant")} IS NULL THEN 'no_grant_date' END,
            CASE WHEN year({timestamp("dateofgrant")}) <> grant_year THEN 'wrong_year' END,
            CASE WHEN cancellationdate <> '' AND {timestamp("cancellationdate")} IS NULL THEN 'bad_cancellation' END
        ], lambda fault: fault IS NOT NULL) AS faults FROM raw_contracts)
    WHERE len(faults) > 0"""

REPEATED_ROW_INFLATION = f"""
    SELECT grant_year, entityid, row_count, amount, surplus_rows, surplus_amount
    FROM (SELECT grant_year, entityid, count(*) AS row_count, {sum_amount_sql()} AS amount FROM contract_rows GROUP BY ALL)
    JOIN (SELECT grant_year, entityid, count(*) AS surplus_rows, {sum_amount_sql()} AS surplus_amount
          FROM (SELECT * FROM contract_rows EXCEPT ALL SELECT DISTINCT * FROM contract_rows) GROUP BY ALL)
    USING (grant_year, entityid)"""

CLEAN_ALL_YEARS = f"SELECT * FROM {cleaned()}"

RECLEAN_ONE_YEAR = f"""
    SELECT * FROM {cleaned("(SELECT * FROM raw_contracts WHERE grant_year = 2025)")}
    UNION ALL SELECT * FROM {merged(normalized())} WHERE grant_year <> 2025"""


def _stage_metrics_sql(stage: str, rows: str) -> str:
    return f"""SELECT y.grant_year, '{stage}' AS stage, count(s.grant_year) AS row_count, {sum_amount_sql()} AS amount,
            count(DISTINCT contractors) AS contractor_values
        FROM (SELECT DISTINCT grant_year FROM raw_contracts) y LEFT JOIN {rows} s ON s.grant_year = y.grant_year
        GROUP BY ALL"""


RESUME_STOPPED_CLEANING = " UNION ALL ".join(
    [
        _stage_metrics_sql("raw", "raw_contracts"),
        _stage_metrics_sql("normalized", normalized()),
        _stage_metrics_sql("merged", merged(normalized())),
        _stage_metrics_sql("fixed", cleaned()),
    ]
)
