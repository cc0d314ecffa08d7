"""Expected results of the report queries, in DuckDB SQL."""

from awardlens.queries.cleaning_sql import cleaned
from awardlens.queries.common_sql import (
    unpivot_dimensions_sql,
    ids,
    join_terms_sql,
    key,
    merged,
    sum_amount_sql,
    parties,
    pct_sql,
)
from awardlens.queries.downloads_sql import REFRESH_AND_CLEAN

_HAS_ID = "contractid IS NOT NULL"
_CANCELLED = "cancellationdate IS NOT NULL"
_CONTRACT_COUNT = "count(DISTINCT contractid)"
_AWARDS = f"(SELECT * FROM {join_terms_sql()} WHERE {_HAS_ID})"


def _measures_sql(prefix: str = "") -> str:
    return f"""{sum_amount_sql(only=_HAS_ID)} AS {prefix}amount, {_CONTRACT_COUNT} AS {prefix}contracts,
        {_CONTRACT_COUNT} FILTER ({_CANCELLED}) AS {prefix}cancelled"""


def _shares_sql(source_sql: str) -> str:
    return f"""WITH tagged AS MATERIALIZED {source_sql}
        SELECT term_name, dimension, category, t.all_amount::DOUBLE AS all_amount, all_cancelled, all_contracts,
            c.amount::DOUBLE AS amount, {pct_sql("c.amount", "t.all_amount")} AS amount_pct,
            cancelled, {pct_sql("cancelled", "all_cancelled")} AS cancelled_pct, cancelled_ids,
            contracts, {pct_sql("contracts", "all_contracts")} AS contracts_pct, contract_ids
        FROM (SELECT term_name, dimension, category, {_measures_sql()},
                  {ids()} AS contract_ids, {ids(_CANCELLED)} AS cancelled_ids
              FROM {unpivot_dimensions_sql("tagged")} WHERE category IS NOT NULL GROUP BY ALL) c
        JOIN (SELECT term_name, {_measures_sql("all_")} FROM tagged GROUP BY ALL) t USING (term_name)"""


def _share_report_sql(dimension: str, start_date: str, end_date: str) -> str:
    source_sql = f"(SELECT *, '' AS term_name FROM contract_rows WHERE dateofgrant::DATE BETWEEN '{start_date}' AND '{end_date}')"
    return f"SELECT * EXCLUDE (term_name, dimension) FROM ({_shares_sql(source_sql)}) WHERE dimension = '{dimension}'"


SHARE_BY_CONTRACTOR = _share_report_sql("contractors", "2025-01-02", "2029-01-01")

SHARE_BY_SERVICE = _share_report_sql("service", "2021-01-02", "2025-01-01")

SHARE_BY_ENTITY = _share_report_sql("entityname", "2025-01-02", "2029-01-01")

SHARE_ALL_TERMS = _shares_sql(join_terms_sql())

PUBLISH_LABELLED_REPORTS = f"""
    SELECT term_name, 'Combined_by_' || subject AS report_name, category_label, s.* EXCLUDE (term_name, dimension)
    FROM ({SHARE_ALL_TERMS}) s
    JOIN (VALUES ('Contractors', 'Contratista'), ('Service', 'Servicio'), ('EntityName', 'Entidad'))
        AS labels(subject, category_label) ON lower(subject) = dimension"""

SHARE_ALL_TERMS_WITHOUT_IDS = (
    f"SELECT * EXCLUDE (contract_ids, cancelled_ids) FROM ({SHARE_ALL_TERMS})"
)

RAW_TO_SHARE_REPORTS = _shares_sql(join_terms_sql(cleaned()))

REFRESH_SHARE_REPORTS = _shares_sql(join_terms_sql(f"({REFRESH_AND_CLEAN})"))

_CONTRACT_ROLLUP_COLUMNS = f"contractid, count(*) AS row_count, {sum_amount_sql()} AS amount, bool_or({_CANCELLED}) AS is_cancelled"

SHARE_REPORT_CONTRACTS = f"""
    SELECT term_name, dimension, category, {_CONTRACT_ROLLUP_COLUMNS}
    FROM {unpivot_dimensions_sql(_AWARDS)} WHERE category IS NOT NULL GROUP BY ALL"""

CONTRACT_ROLLUP = (
    f"SELECT term_name, {_CONTRACT_ROLLUP_COLUMNS} FROM {_AWARDS} GROUP BY ALL"
)

TERM_TOTALS = f"""
    SELECT term_name, count(grant_year) AS row_count, {_measures_sql("all_")}
    FROM office_terms LEFT JOIN {join_terms_sql()} USING (term_name) GROUP BY ALL"""

CANCELLED_AMOUNTS = f"""
    SELECT term_name, dimension, category, {sum_amount_sql(only=_CANCELLED)} AS cancelled_amount, {sum_amount_sql()} AS row_amount,
        {_CONTRACT_COUNT} FILTER ({_CANCELLED}) AS cancelled, {ids(_CANCELLED)} AS cancelled_ids
    FROM {unpivot_dimensions_sql(join_terms_sql())} WHERE category IS NOT NULL GROUP BY ALL HAVING bool_or({_CANCELLED})"""

SHARE_RECONCILIATION = f"""
    SELECT term_name, dimension, {sum_amount_sql(only=f"{_HAS_ID} AND category IS NOT NULL")} AS categorized_amount,
        {sum_amount_sql(only=f"{_HAS_ID} AND category IS NULL")} AS uncategorized_amount,
        {sum_amount_sql(only="contractid IS NULL")} AS no_id_amount, {_CONTRACT_COUNT} AS all_contracts,
        {_CONTRACT_COUNT} FILTER (categories = 0) AS uncategorized_contracts,
        {_CONTRACT_COUNT} FILTER (categories > 1) AS multi_category_contracts
    FROM (SELECT term_name, unnest(['contractors', 'service', 'entityname']) AS dimension FROM office_terms)
    LEFT JOIN (SELECT *, count(DISTINCT category) OVER (PARTITION BY term_name, dimension, contractid) AS categories
               FROM {unpivot_dimensions_sql(join_terms_sql())}) USING (term_name, dimension)
    GROUP BY ALL"""

SHARE_CHANGE_BETWEEN_TERMS = f"""
    WITH sums AS (SELECT term_name, dimension, {key("category")} AS name_key, {sum_amount_sql()} AS paid
                  FROM {unpivot_dimensions_sql(_AWARDS)} GROUP BY ALL),
    shares AS (SELECT *, {pct_sql("paid", "sum(paid) OVER (PARTITION BY term_name, dimension)")} AS part FROM sums),
    steps AS (SELECT term_name, lag(term_name) OVER (ORDER BY date_from) AS earlier FROM office_terms
              QUALIFY earlier IS NOT NULL)
    SELECT term_name, dimension, name_key, coalesce(n.paid, 0) AS amount, coalesce(o.paid, 0) AS previous_amount,
        coalesce(n.part, 0) AS amount_pct, coalesce(o.part, 0) AS previous_pct,
        CASE WHEN o.paid IS NULL THEN 'new' WHEN n.paid IS NULL THEN 'gone' ELSE 'stayed' END AS movement
    FROM (SELECT * FROM shares SEMI JOIN steps USING (term_name)) n
    FULL JOIN (SELECT s.* REPLACE (t.term_name AS term_name) FROM shares s JOIN steps t ON t.earlier = s.term_name) o
    USING (term_name, dimension, name_key) WHERE name_key <> ''"""

SPLIT_CONTRACTORS_BY_TERM = f"""
    SELECT term_name, contractor, list(contractors ORDER BY contractors) AS labels, sum(part) AS amount,
        max(part) AS largest_part
    FROM (SELECT term_name, normalized_contractors AS contractor, contractors, {sum_amount_sql()} AS part
          FROM {join_terms_sql(merged())} WHERE {_HAS_ID} AND contractor <> '' GROUP BY ALL)
    GROUP BY ALL HAVING count(*) > 1"""

TOP_CONTRACTORS_PER_ENTITY = f"""
    SELECT term_name, entityid, (row_number() OVER (agency ORDER BY amount DESC, contractor))::INT AS place,
        contractor, amount, contracts, {pct_sql("amount", "sum(amount) OVER agency")} AS amount_pct
    FROM (SELECT term_name, entityid, {key("contractors")} AS contractor, {sum_amount_sql()} AS amount, {_CONTRACT_COUNT} AS contracts
          FROM {_AWARDS} WHERE entityid IS NOT NULL AND contractor <> '' GROUP BY ALL)
    WINDOW agency AS (PARTITION BY term_name, entityid) QUALIFY place <= 5"""

CONTRACTOR_CONCENTRATION = f"""
    WITH totals AS (
        SELECT term_name, {key("service")} AS service_key, {key("contractors")} AS contractor, {sum_amount_sql()} AS paid
        FROM {_AWARDS} WHERE service_key <> '' AND contractor <> '' GROUP BY ALL HAVING paid > 0),
    ranked AS (
        SELECT *, sum(paid) OVER market AS whole, {pct_sql("paid", "whole")} AS part,
            sum(paid) OVER (market ORDER BY paid DESC, contractor) - paid AS ahead
        FROM totals WINDOW market AS (PARTITION BY term_name, service_key))
    SELECT term_name, service_key, count(*) AS contractor_count, sum(paid) AS amount, max(part) AS top_pct,
        sum(part * part) AS hhi, count(*) FILTER (ahead * 2 < whole) AS contractors_for_half
    FROM ranked GROUP BY ALL"""

JOINT_AWARD_SHARES = f"""
    SELECT term_name, party, {sum_amount_sql(only="len(team) = 1")} AS sole_amount,
        {sum_amount_sql(only="len(team) > 1")} AS joint_amount,
        sum(coalesce(amounttopay, 0)::DOUBLE / len(team)) AS credited_amount, {_CONTRACT_COUNT} AS contracts
    FROM (SELECT *, unnest(team) AS party FROM (SELECT *, {parties("contractors")} AS team FROM {_AWARDS}))
    GROUP BY ALL"""

SERVICE_GROUP_SUBTOTALS = f"""
    SELECT *, {pct_sql("amount", "sum(amount) OVER (PARTITION BY term_name, tier)")} AS amount_pct
    FROM (SELECT term_name, tier, if(tier = 'term', '*', {key("servicegroup")}) AS group_key,
              if(tier = 'service', {key("service")}, '*') AS service_key, {sum_amount_sql()} AS amount, {_CONTRACT_COUNT} AS contracts
          FROM (SELECT *, unnest(['service', 'group', 'term']) AS tier FROM {_AWARDS}) GROUP BY ALL)"""

CANCELLATIONS_ACROSS_TERMS = f"""
    SELECT a.term_name AS award_term, c.term_name AS cancel_term, count(*) AS contracts, sum(worth) AS amount,
        median((ended - awarded)::DOUBLE) AS median_days
    FROM (SELECT min(dateofgrant)::DATE AS awarded, min(cancellationdate)::DATE AS ended, {sum_amount_sql()} AS worth
          FROM contract_rows WHERE {_HAS_ID} GROUP BY contractid)
    JOIN office_terms a ON awarded BETWEEN a.date_from AND a.date_to
    JOIN office_terms c ON ended BETWEEN c.date_from AND c.date_to
    GROUP BY ALL"""

INHERITED_COMMITMENTS = f"""
    SELECT entityid, r.term_name AS award_term, t.term_name AS paying_term, count(*) AS row_count,
        sum(amounttopay::DOUBLE * (least(last_day, date_to) - greatest(first_day, date_from) + 1)
            / (last_day - first_day + 1)) AS amount
    FROM (SELECT *, effectivedatefrom::DATE AS first_day, effectivedateto::DATE AS last_day FROM {_AWARDS}) r
    JOIN office_terms t ON first_day <= date_to AND date_from <= last_day
    WHERE entityid IS NOT NULL AND amounttopay IS NOT NULL AND cancellationdate IS NULL AND first_day <= last_day
    GROUP BY ALL"""

MONTHLY_AWARD_PACE = f"""
    SELECT *, sum(amount) OVER (agency ORDER BY award_month) AS running_amount,
        {pct_sql("running_amount", "sum(amount) OVER agency")} AS running_pct
    FROM (SELECT term_name, entityid, date_trunc('month', dateofgrant)::DATE AS award_month, {sum_amount_sql()} AS amount,
              {_CONTRACT_COUNT} AS contracts
          FROM {_AWARDS} WHERE entityid IS NOT NULL GROUP BY ALL)
    WINDOW agency AS (PARTITION BY term_name, entityid)"""
