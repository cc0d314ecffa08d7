"""Expected results of the name queries, in DuckDB SQL."""

from awardlens.queries.common_sql import (
    components,
    key,
    keyed,
    merged,
    sum_amount_sql,
    parties,
    unpivot_sql,
)
from awardlens.schema import CONTRACTS, NAME_COLUMNS

ADD_MATCH_KEYS = f"SELECT * FROM {keyed()}"

MERGE_SPELLINGS = f"SELECT * FROM {merged()}"

MERGE_SPELLINGS_ACROSS_YEARS = (
    f"SELECT {', '.join(CONTRACTS.names)} FROM {merged(scope='')}"
)

_NAMES = unpivot_sql("contract_rows", NAME_COLUMNS, "column_name", "raw_value")

_SPELLINGS = f"""(
    SELECT *, (sum(freq) OVER same_key)::BIGINT AS total_rows, count(*) OVER same_key AS variants,
        (row_number() OVER (same_key ORDER BY freq DESC, raw_value))::INT AS form_rank
    FROM (SELECT column_name, grant_year, {key("raw_value")} AS norm_value, raw_value, count(*) AS freq
          FROM {_NAMES} GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY column_name, grant_year, norm_value))"""

CANONICAL_SPELLINGS = f"""
    SELECT column_name, grant_year, norm_value, raw_value AS canonical, freq, total_rows, variants
    FROM {_SPELLINGS} WHERE form_rank = 1 AND norm_value <> ''"""

SPELLING_MERGE_STATS = f"""
    SELECT grant_year, column_name, sum(freq)::BIGINT AS total_rows,
        count(*) FILTER (norm_value <> '' AND form_rank = 1) AS name_keys,
        count(*) FILTER (norm_value <> '' AND form_rank = 2) AS contested_keys,
        coalesce(sum(freq) FILTER (norm_value <> '' AND form_rank > 1), 0)::BIGINT AS rows_updated
    FROM {_SPELLINGS} GROUP BY ALL"""

TOP_NAME_CONFLICTS = f"""
    SELECT grant_year, column_name,
        (dense_rank() OVER (PARTITION BY grant_year, column_name ORDER BY total_rows DESC, norm_value))::INT
            AS group_rank,
        form_rank, norm_value, raw_value, freq, total_rows, variants,
        form_rank = 1 AS is_canonical, form_rank = 5 AND variants > 5 AS is_truncated
    FROM {_SPELLINGS} WHERE norm_value <> '' AND variants > 1 AND form_rank <= 5 QUALIFY group_rank <= 5"""

MATCH_KEY_MODES = f"""
    SELECT *, count(DISTINCT first_run_key) OVER (PARTITION BY column_name, full_key) AS split_into
    FROM (SELECT column_name, raw_value, count(*) AS row_count, {key("raw_value")} AS full_key,
              regexp_replace(lower(raw_value), '[^0-9a-z]+', '') AS first_run_key
          FROM {_NAMES} WHERE raw_value IS NOT NULL GROUP BY ALL)"""

CONTRACTOR_NETWORKS = f"""
    WITH teams AS (SELECT DISTINCT {parties("contractors")} AS team FROM contract_rows),
    pairs AS MATERIALIZED (
        SELECT DISTINCT a, b FROM (SELECT a, unnest(team) AS b FROM (SELECT team, unnest(team) AS a FROM teams))
        WHERE a <> b)
    SELECT node AS party, root AS network, count(*) OVER (PARTITION BY root) AS network_size, partners
    FROM {components("pairs")} JOIN (SELECT a AS node, count(*) AS partners FROM pairs GROUP BY a) USING (node)"""

ENTITY_ALIAS_GROUPS = f"""
    WITH counts AS (SELECT entityid, {key("entityname")} AS name_key, count(*) AS n
                    FROM contract_rows WHERE entityid IS NOT NULL GROUP BY ALL),
    shares AS (SELECT *, (sum(n) OVER (PARTITION BY entityid))::BIGINT AS row_count FROM counts),
    agencies AS (
        SELECT entityid, row_count,
            coalesce(list(name_key ORDER BY name_key) FILTER (name_key <> '' AND n * 10 >= row_count), []) AS name_keys
        FROM shares GROUP BY ALL),
    pairs AS (SELECT x.entityid AS a, y.entityid AS b FROM agencies x JOIN agencies y
              ON x.entityid = y.entityid OR list_has_any(x.name_keys, y.name_keys))
    SELECT entityid, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size, row_count, name_keys
    FROM agencies JOIN {components("pairs")} ON node = entityid"""

# Block on 4-character prefixes and suffixes: in a key of 10+ characters, a single edit cannot change both.
NEAR_DUPLICATE_CONTRACTORS = f"""
    WITH names AS MATERIALIZED (
        SELECT {key("contractors")} AS contractor, count(*) AS row_count FROM contract_rows
        WHERE NOT contains(contractors, '; ') AND length(contractor) >= 10 GROUP BY ALL),
    ends AS (SELECT contractor, unnest([contractor[:4], contractor[-4:]]) AS piece FROM names),
    pairs AS (SELECT x.contractor AS a, y.contractor AS b FROM ends x JOIN ends y USING (piece)
              WHERE abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) = 1)
    SELECT contractor,
        first_value(contractor) OVER (PARTITION BY root ORDER BY row_count DESC, contractor) AS representative,
        count(*) OVER (PARTITION BY root) AS group_size, row_count
    FROM names JOIN {components("pairs")} ON node = contractor"""

SCREEN_WATCHED_CONTRACTORS = f"""
    SELECT watched_name, contractor, watched_name = contractor AS whole_name, row_count, amount, contracts
    FROM (SELECT DISTINCT normalized_contractors AS watched_name FROM review_decisions
          WHERE verdict IN ('fix', 'drop') AND normalized_contractors <> '')
    JOIN (SELECT {key("contractors")} AS contractor, count(*) AS row_count, {sum_amount_sql()} AS amount,
              count(DISTINCT contractid) AS contracts
          FROM contract_rows GROUP BY ALL) ON contains(contractor, watched_name)"""
