"""DuckDB reference SQL for the correction queries."""

from awardlens.queries.common_sql import (
    join_terms_sql,
    key,
    keyed,
    sum_amount_sql,
    pct_sql,
)
from awardlens.schema import NAME_COLUMNS, key_column

_TYPES = {
    "contractid": "BIGINT",
    "entityid": "BIGINT",
    "amounttopay": "DECIMAL(18, 2)",
} | dict.fromkeys(
    ("contractnumber", *NAME_COLUMNS, *map(key_column, NAME_COLUMNS)), "VARCHAR"
)

_RULES = """(
    SELECT file_no, rule_kind, generate_subscripts(rules, 1)::INT AS rule_no, unnest(rules) AS rule
    FROM (SELECT *, CASE json_type(part) WHEN 'ARRAY' THEN json_extract(part, '$[*]')
                    WHEN 'OBJECT' THEN [part] END AS rules
          FROM (SELECT file_no, unnest(['Drop', 'Fix']) AS rule_kind,
                       unnest(json_extract(body, ['$.Drop', '$.Fix'])) AS part FROM rule_files)))"""

_FIELDS = f"""(
    SELECT *, rule_kind = 'Fix' AND ends_with(field, '_new') AS assigns,
        lower(CASE WHEN assigns THEN field[:-5] ELSE field END) AS column_name,
        json_extract(rule, '/' || field) AS field_value
    FROM (SELECT *, generate_subscripts(json_keys(rule), 1)::INT AS field_no, unnest(json_keys(rule)) AS field
          FROM {_RULES}))"""

PARSE_RULE_FILES = f"""
    SELECT file_no, rule_kind, rule_no, field_no, if(assigns, 'assign', 'condition') AS field_role, column_name,
        CASE WHEN json_type(field_value) = 'VARCHAR' THEN field_value ->> '$' END AS text_value,
        CASE WHEN json_type(field_value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (field_value ->> '$')::DOUBLE END AS number_value
    FROM {_FIELDS}"""

# One step per drop rule and per assignment, numbered in execution order.
_STEPS = f"""(
    WITH fields AS (SELECT *, field_value ->> '$' AS wanted FROM {_FIELDS}),
    tests AS (SELECT file_no, rule_kind, rule_no, list((column_name, wanted)) AS tests
              FROM fields WHERE NOT assigns GROUP BY ALL)
    SELECT file_no, rule_kind, rule_no, if(assigns, column_name, NULL) AS target, wanted AS new_value,
        coalesce(tests, []) AS tests, row_number() OVER (ORDER BY rule_kind, file_no, rule_no, field_no) AS step
    FROM fields LEFT JOIN tests USING (file_no, rule_kind, rule_no)
    WHERE assigns OR (rule_kind = 'Drop' AND field_no = 1))"""


def _rule_matches_sql(column_types: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN r.{name} = try_cast(test[2] AS {sql_type if sql_type == 'VARCHAR' else 'DECIMAL(38, 10)'})"
        for name, sql_type in column_types.items()
    )
    return f"(len(list_filter(s.tests, lambda test: CASE test[1] {when_clauses} END)) = len(s.tests))"


def _rule_state_ctes(
    rows: str, rule_files: str = "rule_files", only: str = "true", **extra_types: str
) -> str:
    """Build the ``steps`` and ``states`` CTEs. ``states`` holds the rows remaining after each step count ``done``."""
    predicate = f"({only} AND {_rule_matches_sql(_TYPES | extra_types)})"
    assignments = ", ".join(
        f"CASE WHEN s.target = '{name}' AND {predicate} THEN try_cast(s.new_value AS {sql_type}) ELSE r.{name} END AS {name}"
        for name, sql_type in (_TYPES | extra_types).items()
    )
    return f"""WITH RECURSIVE steps AS MATERIALIZED {_STEPS.replace("rule_files", rule_files)},
        states AS (
            SELECT *, 0::BIGINT AS done FROM {rows}
            UNION ALL
            SELECT r.* REPLACE ({assignments}, s.step AS done) FROM states r JOIN steps s ON s.step = r.done + 1
            WHERE s.rule_kind = 'Fix' OR NOT {predicate})"""


def corrected(
    rows: str, rule_files: str = "rule_files", only: str = "true", **extra_types: str
) -> str:
    """Apply the rules to ``rows``. ``extra_types`` gives the SQL types of extra columns the rules may reference.

    A step ``s`` applies to a row ``r`` only when the ``only`` predicate is true.
    """
    ctes = _rule_state_ctes(rows, rule_files, only, **extra_types)
    return f"({ctes} SELECT * EXCLUDE (done) FROM states WHERE done = (SELECT count(*) FROM steps))"


APPLY_CORRECTIONS = f"SELECT * FROM {corrected(keyed())}"

RULE_MATCH_COUNTS = f"""{_rule_state_ctes(keyed())},
    first_steps AS (SELECT * FROM steps QUALIFY step = min(step) OVER (PARTITION BY file_no, rule_kind, rule_no)),
    hits AS (SELECT s.step, count(*) AS n FROM states r JOIN first_steps s ON s.step = r.done + 1
             WHERE {_rule_matches_sql(_TYPES)} GROUP BY ALL)
    SELECT file_no, rule_kind, rule_no, coalesce(n, 0) AS matched_rows,
        CASE WHEN step IS NULL THEN 'skipped' WHEN n IS NULL THEN 'dead' ELSE 'applied' END AS outcome
    FROM {_RULES} LEFT JOIN first_steps USING (file_no, rule_kind, rule_no) LEFT JOIN hits USING (step)"""

# Each contract row with its review outcome: dropped flag, final amount and number of fixes applied.
REVIEW_OUTCOMES = f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, {key("contractors")} AS contractor, row_number() OVER () AS row_no FROM contract_rows),
    chain AS (
        SELECT row_no, contractid, contractor, amounttopay AS amount, NULL::BIGINT AS last_id, 0 AS fixes
        FROM numbered
        UNION ALL
        SELECT c.row_no, c.contractid, c.contractor, d.amounttopay_new, d.review_id, c.fixes + 1
        FROM chain c JOIN review_decisions d ON d.verdict = 'fix' AND d.contractid = c.contractid
            AND d.normalized_contractors = c.contractor AND d.amounttopay = c.amount
        WHERE c.last_id IS NULL OR d.review_id > c.last_id
        QUALIFY d.review_id = min(d.review_id) OVER (PARTITION BY c.row_no))
    SELECT n.* EXCLUDE (row_no, contractor), c.amount AS reviewed_amount, c.fixes AS fixes_applied,
        EXISTS (SELECT 1 FROM review_decisions d WHERE d.verdict = 'drop' AND d.contractid = n.contractid
                AND d.normalized_contractors = n.contractor) AS dropped
    FROM numbered n JOIN chain c USING (row_no) QUALIFY c.fixes = max(c.fixes) OVER (PARTITION BY row_no))"""

APPLY_REVIEW_DECISIONS = f"""
    SELECT * EXCLUDE (reviewed_amount, dropped) REPLACE (reviewed_amount AS amounttopay)
    FROM {REVIEW_OUTCOMES} WHERE NOT dropped"""

CORRECTION_IMPACT = f"""
    SELECT *, {pct_sql("amount_before", "sum(amount_before) OVER term")} AS pct_before,
        {pct_sql("amount_after", "sum(amount_after) OVER term")} AS pct_after
    FROM (SELECT term_name, entityid, {sum_amount_sql()} AS amount_before,
              {sum_amount_sql("reviewed_amount", "NOT dropped")} AS amount_after, count(*) FILTER (dropped) AS dropped_rows,
              count(*) FILTER (NOT dropped AND reviewed_amount IS DISTINCT FROM amounttopay) AS changed_rows
          FROM {join_terms_sql(REVIEW_OUTCOMES)} WHERE contractid IS NOT NULL GROUP BY ALL)
    WINDOW term AS (PARTITION BY term_name) QUALIFY entityid IS NOT NULL"""
