"""Expected final results of the streaming queries, as DuckDB SQL batch queries over the full input."""

from awardlens.queries.amounts_sql import CONTRACTOR_AMOUNT_STATS
from awardlens.queries.common_sql import key, label
from awardlens.queries.downloads_sql import (
    EXPECTED_ROWS,
    INGEST_RESULT_PAGES,
    PAGES,
    RECEIVED_COUNTS,
    REFRESH_AND_CLEAN,
)
from awardlens.queries.names_sql import CANONICAL_SPELLINGS
from awardlens.queries.reports_sql import SHARE_ALL_TERMS

STREAM_INGEST_PAGES = INGEST_RESULT_PAGES

STREAM_REFRESH_AND_CLEAN = REFRESH_AND_CLEAN

STREAM_FETCH_PROGRESS = f"""
    SELECT fetch_id, deliveries, received_pages, bad_pages, received_rows, expected_rows, first_landed, last_landed
    FROM (SELECT fetch_id, count(*) AS deliveries, min(landed_at) AS first_landed, max(landed_at) AS last_landed
          FROM fetch_pages GROUP BY ALL)
    JOIN (SELECT fetch_id, {RECEIVED_COUNTS}, {EXPECTED_ROWS} AS expected_rows FROM {PAGES} GROUP BY ALL) USING (fetch_id)"""

STREAM_SERVICE_SHARES = f"""
    SELECT term_name, category, amount, amount_pct, contracts, contracts_pct, cancelled, cancelled_pct
    FROM ({SHARE_ALL_TERMS}) WHERE dimension = 'service' AND contracts > 0"""

STREAM_CANONICAL_CONTRACTORS = f"""
    SELECT * EXCLUDE (column_name) FROM ({CANONICAL_SPELLINGS}) WHERE column_name = 'contractors'"""

STREAM_OUTLIER_ALERTS = f"""
    SELECT contractor, contractid, grant_year, amounttopay, n_obs, median_amount, mad,
        abs(amounttopay::DOUBLE - median_amount) / nullif(mad_scaled, 0) AS robust_z
    FROM (SELECT *, {key(label("contractors"))} AS contractor FROM raw_contracts WHERE amounttopay >= 10000)
    JOIN ({CONTRACTOR_AMOUNT_STATS}) USING (contractor) WHERE robust_z > 3.5"""

STREAM_REVIEW_STATUS = """
    SELECT contractid, normalized_contractors, review_id, verdict, amounttopay_new, reviewed_at,
        count(*) OVER same_case AS decisions
    FROM review_decisions WHERE contractid IS NOT NULL AND normalized_contractors IS NOT NULL
    WINDOW same_case AS (PARTITION BY contractid, normalized_contractors)
    QUALIFY row_number() OVER (same_case ORDER BY reviewed_at DESC, review_id DESC) = 1"""
