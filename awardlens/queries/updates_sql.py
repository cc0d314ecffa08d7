"""DuckDB reference SQL for the update queries, using full recomputation instead of incremental updates."""

from awardlens.queries.amounts_sql import IS_OUTLIER, eligible, robust_z_sql
from awardlens.queries.cleaning_sql import CLEAN_ALL_YEARS
from awardlens.queries.common_sql import key, keyed, normalized, unpivot_sql
from awardlens.queries.corrections_sql import corrected
from awardlens.queries.downloads_sql import (
    ROW_HISTORY_CTES,
    REFRESH_AND_CLEAN,
    REFRESH_RAW_TABLE,
)
from awardlens.schema import KEYED_CONTRACTS, NAME_COLUMNS

_COLUMNS = ", ".join(KEYED_CONTRACTS.names)


def _cleaned_snapshot_sql(date_condition: str) -> str:
    return REFRESH_AND_CLEAN.replace(
        "FROM fetch_pages", f"FROM fetch_pages WHERE landed_at::DATE {date_condition}"
    )


_VERSIONS = (
    CLEAN_ALL_YEARS,
    _cleaned_snapshot_sql("< '2026-01-25'"),
    _cleaned_snapshot_sql("<= '2026-01-25'"),
    REFRESH_AND_CLEAN,
)
_ALL_VERSIONS = " UNION ALL ".join(
    f"SELECT {version} AS version, {_COLUMNS} FROM ({snapshot_sql})"
    for version, snapshot_sql in enumerate(_VERSIONS)
)

INCREMENTAL_REFRESH_FEED = f"""
    SELECT run_no, {_COLUMNS}, sum(sign)::BIGINT AS delta
    FROM (SELECT *, unnest([version, version + 1]) AS run_no, unnest([1, -1]) AS sign FROM ({_ALL_VERSIONS}))
    WHERE run_no BETWEEN 1 AND 3 GROUP BY ALL HAVING delta <> 0"""

UNDO_LATE_REFRESH = f"""
    SELECT {_COLUMNS}, sum(sign)::BIGINT AS delta
    FROM (SELECT {_COLUMNS}, 1 AS sign FROM ({_VERSIONS[1]}) UNION ALL SELECT {_COLUMNS}, -1 FROM ({REFRESH_AND_CLEAN}))
    GROUP BY ALL HAVING delta <> 0"""

_NAMES = unpivot_sql(
    normalized(f"({ROW_HISTORY_CTES} SELECT * FROM lives)"),
    NAME_COLUMNS,
    "column_name",
    "spelling",
)

REFRESH_SPELLING_VOTES = f"""
    SELECT column_name, grant_year, norm_value,
        first(spelling ORDER BY old DESC, spelling) FILTER (old > 0) AS canonical_before,
        first(spelling ORDER BY new DESC, spelling) FILTER (new > 0) AS canonical_after,
        sum(old)::BIGINT AS rows_before, sum(new)::BIGINT AS rows_after,
        if(canonical_before IS DISTINCT FROM canonical_after, sum(kept), 0)::BIGINT AS respelled_rows
    FROM (SELECT column_name, grant_year, {key("spelling")} AS norm_value, spelling,
              count(*) FILTER (turn = 0) AS old, count(*) FILTER (removed IS NULL) AS new,
              count(*) FILTER (turn = 0 AND removed IS NULL) AS kept
          FROM {_NAMES} GROUP BY ALL)
    WHERE norm_value <> '' GROUP BY column_name, grant_year, norm_value HAVING bool_or(old <> new)"""

# Emit each row twice per rule file: one copy gets only the earlier files' corrections, the other also this file's.
_TRIALS = f"""(
    SELECT c.*, f.file_no AS turn, unnest([false, true]) AS inclusive
    FROM (SELECT *, row_number() OVER () AS row_no FROM {keyed()}) c, rule_files f)"""
_RULE_FILE_APPLIES = "(s.file_no < r.turn OR s.file_no = r.turn AND r.inclusive)"
_CHANGED_COLUMNS = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in sorted(KEYED_CONTRACTS.names)
)

PATCH_CORRECTIONS = f"""
    WITH trials AS MATERIALIZED {corrected(_TRIALS, only=_RULE_FILE_APPLIES)}
    SELECT old.turn AS file_no, if(new.row_no IS NULL, 'dropped', 'fixed') AS action,
        list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL AND new.row_no IS NOT NULL) AS changed_columns,
        old.amounttopay AS amount_before,
        {", ".join(f"if(new.row_no IS NULL, old.{name}, new.{name}) AS {name}" for name in KEYED_CONTRACTS.names)}
    FROM (SELECT * FROM trials WHERE NOT inclusive) old
    LEFT JOIN (SELECT * FROM trials WHERE inclusive) new ON new.row_no = old.row_no AND new.turn = old.turn
    WHERE new.row_no IS NULL OR len(changed_columns) > 0"""


def _outlier_flags_sql(raw_table: str) -> str:
    return f"""(
        SELECT contractor, contractid, amounttopay, count(*) FILTER ({IS_OUTLIER}) AS flagged, n_obs, median_amount, mad,
            robust_z
        FROM {robust_z_sql(eligible(normalized(raw_table)))} GROUP BY ALL)"""


REFRESH_OUTLIER_FLAGS = f"""
    WITH new AS MATERIALIZED {_outlier_flags_sql(f"({REFRESH_RAW_TABLE})")},
    sides AS (
        SELECT contractor, contractid, amounttopay, bool_or(is_new) AS still_there,
            sum(if(is_new, 0, flagged))::BIGINT AS flagged_before, sum(if(is_new, flagged, 0))::BIGINT AS flagged_after,
            max(robust_z) FILTER (is_new AND flagged > 0) AS robust_z
        FROM (SELECT *, false AS is_new FROM {_outlier_flags_sql("raw_contracts")} UNION ALL SELECT *, true FROM new)
        GROUP BY ALL HAVING sum(flagged) > 0)
    SELECT contractor, contractid, amounttopay,
        CASE WHEN flagged_before = 0 THEN 'new' WHEN flagged_after > 0 THEN 'kept' WHEN still_there THEN 'cleared'
            ELSE 'gone' END AS status,
        flagged_before, flagged_after, n_obs, median_amount, mad, robust_z
    FROM sides LEFT JOIN (SELECT DISTINCT contractor, n_obs, median_amount, mad FROM new WHERE n_obs >= 3)
        USING (contractor)"""
