"""Expected results of the download queries, in DuckDB SQL."""

from awardlens.queries.cleaning_sql import cleaned
from awardlens.queries.common_sql import (
    epoch_to_timestamp_sql,
    label,
    sum_amount_sql,
    normalized,
    timestamp,
)
from awardlens.schema import DATE_COLUMNS, OPTIONAL_COLUMNS, RAW_CONTRACTS

# Deduplicated pages. ``page`` is the parsed body, or NULL if the body is not a JSON object.
PAGES = """(
    SELECT fetch_id, page_no,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS page,
        CASE WHEN page IS NOT NULL THEN coalesce(json_array_length(page, '$.data'), 0)::BIGINT END AS items
    FROM (SELECT DISTINCT fetch_id, page_no, body FROM fetch_pages))"""

RECORDS = f"""(
    SELECT * FROM (
        SELECT fetch_id, page_no, grant_year, generate_subscripts(json_extract(page, '$.data[*]'), 1)::INT AS item_no,
            unnest(json_extract(page, '$.data[*]')) AS item
        FROM {PAGES} JOIN fetch_runs USING (fetch_id))
    WHERE len(json_keys(item)) > 0)"""


def _parse_number_sql(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {sql_type}) END"


def _json_id_sql(field: str) -> str:
    return _parse_number_sql(f"(item ->> '{field}')", r"[-+]?\d+", "BIGINT")


_JSON_AMOUNT = _parse_number_sql(
    "(item ->> 'AmountToPay')", r"[-+]?\d+(\.\d+)?([eE][-+]?\d+)?", "DECIMAL(18, 2)"
)
_PLAIN_AMOUNT = _parse_number_sql(
    "trim(amounttopay, ' ')", r"[-+]?\d+(\.\d+)?", "DECIMAL(18, 2)"
)

_FETCHED_ROWS = f"""(
    SELECT fetch_id, page_no, item_no, {_json_id_sql("ContractId")} AS contractid,
        item ->> 'ContractNumber' AS contractnumber, {_json_id_sql("EntityId")} AS entityid,
        item ->> 'EntityName' AS entityname, item ->> 'Contractors' AS contractors, item ->> 'Service' AS service,
        item ->> 'ServiceGroup' AS servicegroup, item ->> 'DateOfGrant' AS dateofgrant,
        item ->> 'EffectiveDateFrom' AS effectivedatefrom, item ->> 'EffectiveDateTo' AS effectivedateto,
        item ->> 'CancellationDate' AS cancellationdate, {_JSON_AMOUNT} AS amounttopay, grant_year,
        item ->> 'PCONumber' AS pconumber, {_json_id_sql("FundId")} AS fundid, {_json_id_sql("ContractingFormId")} AS contractingformid
    FROM {RECORDS})"""
_OPTIONAL_COLUMN_LIST = ", ".join(OPTIONAL_COLUMNS.names)
_RAW_COLUMNS = ", ".join(RAW_CONTRACTS.names)

INGEST_RESULT_PAGES = f"SELECT * EXCLUDE ({_OPTIONAL_COLUMN_LIST}) FROM {_FETCHED_ROWS}"

_EARLY_DATES = ", ".join(
    f"{epoch_to_timestamp_sql(f'try_cast(trunc({name}) AS HUGEINT)')} AS {name}"
    for name in DATE_COLUMNS
)

UNION_YEAR_SCHEMAS = f"""
    SELECT *, NULL::VARCHAR AS pconumber, 'raw' AS origin FROM {normalized()}
    UNION ALL BY NAME
    SELECT * REPLACE ({label("contractors")} AS contractors, {_EARLY_DATES}, {_PLAIN_AMOUNT} AS amounttopay),
        'early' AS origin
    FROM early_contracts"""


def _day(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\d\d?/\d\d? *')
        THEN try_strptime(trim({expr}) || '/' || grant_year, '%d/%m/%Y')::DATE END"""


_FIRST_BOUND = "coalesce(date_from, if(scheduled, strftime(started_at::DATE - 1, '%d/%m'), '01/01'))"
_LAST_BOUND = "coalesce(nullif(date_to, ''), '31/12')"

FETCH_WINDOWS = f"""
    SELECT fetch_id, {_day(_FIRST_BOUND)} AS window_from, {_day(_LAST_BOUND)} AS window_to,
        coalesce(window_from <= window_to, false) AS valid
    FROM fetch_runs"""


def _json_count_sql(field: str) -> str:
    return f"CASE WHEN json_type(page, '$.{field}') LIKE '%BIGINT' THEN try_cast(page ->> '{field}' AS BIGINT) END"


# Aggregates over the pages of a fetch.
RECEIVED_COUNTS = """count(page) AS received_pages, count(page_no) - count(page) AS bad_pages,
    coalesce(sum(items), 0)::BIGINT AS received_rows"""
EXPECTED_ROWS = f"""max(coalesce(nullif({_json_count_sql("recordsFiltered")}, 0), {_json_count_sql("recordsTotal")}, 0))
    FILTER (page_no = 1 AND page IS NOT NULL)"""

FETCH_PAGE_AUDIT = f"""
    SELECT fetch_id, {EXPECTED_ROWS} AS expected_rows,
        CASE WHEN expected_rows IS NOT NULL THEN greatest(1, ceil(expected_rows / page_length))::BIGINT END
            AS expected_pages,
        {RECEIVED_COUNTS}, min(page_no) FILTER (page_no > 1 AND items < page_length) AS first_short_page,
        coalesce(received_pages >= expected_pages AND received_rows >= expected_rows, false) AS complete
    FROM fetch_runs LEFT JOIN {PAGES} USING (fetch_id) GROUP BY fetch_id, page_length"""

_VALID_FETCHES = f"""(
    SELECT fetch_id, entityid, grant_year, window_from, window_to, complete,
        row_number() OVER (ORDER BY started_at, fetch_id) AS turn
    FROM fetch_runs JOIN ({FETCH_WINDOWS}) USING (fetch_id) JOIN ({FETCH_PAGE_AUDIT}) USING (fetch_id) WHERE valid)"""

PLAN_REFETCH_WINDOWS = f"""
    SELECT entityid, grant_year, min(day) AS gap_from, max(day) AS gap_to, count(*)::INT AS gap_days
    FROM (SELECT entityid, grant_year, day,
              day - (row_number() OVER (PARTITION BY entityid, grant_year ORDER BY day))::INT AS gap
          FROM (SELECT *, unnest(generate_series(window_from, window_to, INTERVAL 1 DAY))::DATE AS day
                FROM {_VALID_FETCHES})
          GROUP BY entityid, grant_year, day HAVING NOT arg_max(complete, turn))
    GROUP BY entityid, grant_year, gap"""

PAGE_FIELD_INVENTORY = f"""
    SELECT grant_year, field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS records, year_records
    FROM (SELECT grant_year, year_records, unnest(json_keys(item)) AS field_name,
              unnest(json_type(item, '$.*')) AS kind
          FROM (SELECT *, count(*) OVER (PARTITION BY grant_year) AS year_records FROM {RECORDS}))
    GROUP BY ALL"""

# CTEs for the valid, complete fetches and for row history. Each row carries the sequence number of the
# fetch that inserted it (``turn``, 0 for existing rows) and of the one that deleted it (``removed``), if any.
ROW_HISTORY_CTES = f"""
    WITH usable AS MATERIALIZED (SELECT * FROM {_VALID_FETCHES} WHERE complete),
    candidates AS (
        SELECT *, 0 AS turn FROM raw_contracts
        UNION ALL BY NAME
        SELECT r.*, u.turn FROM {_FETCHED_ROWS} r JOIN usable u USING (fetch_id)),
    lives AS MATERIALIZED (
        SELECT *, (SELECT min(u.turn) FROM usable u WHERE u.entityid = c.entityid AND u.grant_year = c.grant_year
                   AND u.turn > c.turn AND c.day BETWEEN u.window_from AND u.window_to) AS removed
        FROM (SELECT *, {timestamp("dateofgrant")}::DATE AS day FROM candidates) c)"""

REFRESH_RAW_TABLE = f"{ROW_HISTORY_CTES} SELECT {_RAW_COLUMNS}, fetch_id FROM lives WHERE removed IS NULL"

# Normalized union of the refreshed and early-schema rows, including optional columns.
ALL_YEARS_REFRESHED = f"""(
    SELECT * FROM {normalized(f"({ROW_HISTORY_CTES} SELECT {_RAW_COLUMNS}, {_OPTIONAL_COLUMN_LIST} FROM lives WHERE removed IS NULL)")}
    UNION ALL BY NAME SELECT * EXCLUDE (origin) FROM ({UNION_YEAR_SCHEMAS}) WHERE origin = 'early')"""

CONTRACT_VERSION_HISTORY = f"""{ROW_HISTORY_CTES},
    states AS (
        SELECT contractid, s.turn, count(*) FILTER (counts) AS row_count, {sum_amount_sql(only="counts")} AS amount,
            bool_or(counts AND {timestamp("cancellationdate")} IS NOT NULL) AS cancelled
        FROM (SELECT DISTINCT contractid, unnest([turn, removed]) AS turn FROM lives) s JOIN lives l USING (contractid),
            (SELECT l.turn <= s.turn AND coalesce(s.turn < l.removed, true) AS counts)
        WHERE s.turn IS NOT NULL GROUP BY ALL),
    versions AS (
        SELECT *, lag(row_count, 1, 0) OVER w AS rows_before FROM states
        WINDOW w AS (PARTITION BY contractid ORDER BY turn)
        QUALIFY (row_count, amount, cancelled) IS DISTINCT FROM lag((row_count, amount, cancelled)) OVER w)
    SELECT contractid, (row_number() OVER later)::INT AS version_no,
        CASE WHEN turn = 0 THEN 'stored' WHEN rows_before = 0 THEN 'added' WHEN row_count = 0 THEN 'removed'
            ELSE 'changed' END AS change_kind,
        fetch_id, started_at AS valid_from, lead(started_at) OVER later AS valid_to, row_count, amount, cancelled
    FROM versions LEFT JOIN usable USING (turn) LEFT JOIN fetch_runs USING (fetch_id)
    WINDOW later AS (PARTITION BY contractid ORDER BY turn)"""

RETIRE_SUPERSEDED_FETCHES = f"""{ROW_HISTORY_CTES},
    days AS (
        SELECT arg_max(fetch_id, turn) AS fetch_id
        FROM (SELECT *, unnest(generate_series(window_from, window_to, INTERVAL 1 DAY)) AS day FROM usable)
        GROUP BY entityid, grant_year, day)
    SELECT fetch_id, CASE WHEN fetch_id NOT IN (SELECT fetch_id FROM usable) THEN 'unusable'
        WHEN live_rows + live_days = 0 THEN 'retired' ELSE 'live' END AS status, page_count, live_rows, live_days
    FROM (SELECT fetch_id,
              (SELECT count(DISTINCT page_no) FROM fetch_pages WHERE fetch_id = r.fetch_id) AS page_count,
              (SELECT count(*) FROM lives WHERE fetch_id = r.fetch_id AND removed IS NULL) AS live_rows,
              (SELECT count(*) FROM days WHERE fetch_id = r.fetch_id)::INT AS live_days
          FROM fetch_runs r)"""

SEARCH_BY_FUND_AND_FILING = f"""
    SELECT request_id, contractid, entityid, contractors, dateofgrant, amounttopay, grant_year, fundid,
        contractingformid, pconumber, count(*) OVER (PARTITION BY request_id) AS records_filtered
    FROM {ALL_YEARS_REFRESHED}, range(1, 5) AS requests(request_id)
    WHERE [fundid = 100, fundid = 142 AND dateofgrant::DATE BETWEEN '2021-01-02' AND '2025-01-01',
           pconumber = 'PCO-22891', contractingformid = 1][request_id]"""

REFRESH_AND_CLEAN = f"SELECT * FROM {cleaned(f'(SELECT * EXCLUDE (fetch_id) FROM ({REFRESH_RAW_TABLE}))')}"

REFETCH_CHANGES = f"""
    SELECT contractid,
        CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
        * EXCLUDE (contractid)
    FROM (SELECT contractid, count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after,
              {sum_amount_sql(only="is_old")} AS amount_before, {sum_amount_sql(only="NOT is_old")} AS amount_after,
              bool_or(is_old AND ended) AS cancelled_before, bool_or(NOT is_old AND ended) AS cancelled_after
          FROM (SELECT *, {timestamp("cancellationdate")} IS NOT NULL AS ended
                FROM (SELECT *, true AS is_old FROM raw_contracts
                      UNION ALL BY NAME SELECT *, false AS is_old FROM ({REFRESH_RAW_TABLE})))
          WHERE contractid IS NOT NULL GROUP BY ALL)
    WHERE rows_before <> rows_after OR amount_before <> amount_after OR cancelled_before <> cancelled_after"""

SEARCH_CONTRACTS = """
    SELECT q.request_id,
        row_number() OVER (PARTITION BY q.request_id
            ORDER BY c.dateofgrant, c.contractid, c.amounttopay, c.contractors) AS hit_no,
        c.dateofgrant, c.contractid, c.amounttopay, c.contractors,
        count(*) OVER (PARTITION BY q.request_id) AS records_filtered
    FROM search_requests q JOIN contract_rows c
        ON (q.entityid IS NULL OR q.entityid = c.entityid)
        AND (q.contractnumber IS NULL OR q.contractnumber = c.contractnumber)
        AND (q.service IS NULL OR q.service = c.service)
        AND (q.servicegroup IS NULL OR q.servicegroup = c.servicegroup)
        AND (q.contractorname IS NULL OR contains(lower(c.contractors), lower(q.contractorname)))
        AND (q.dateofgrantfrom IS NULL OR c.dateofgrant::DATE >= q.dateofgrantfrom)
        AND (q.dateofgrantto IS NULL OR c.dateofgrant::DATE <= q.dateofgrantto)
        AND (q.effectivedatefrom IS NULL OR c.effectivedatefrom::DATE >= q.effectivedatefrom)
        AND (q.effectivedateto IS NULL OR c.effectivedateto::DATE <= q.effectivedateto)
        AND (q.amountfrom IS NULL OR c.amounttopay >= q.amountfrom)
        AND (q.amountto IS NULL OR c.amounttopay <= q.amountto)
    QUALIFY hit_no > q.start_row AND hit_no <= q.start_row::BIGINT + q.page_length"""

SEARCH_INDEXED_CONTRACTS = SEARCH_CONTRACTS
