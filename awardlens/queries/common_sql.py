"""Shared DuckDB SQL fragments. Each function takes and returns SQL text."""

from awardlens.schema import DATE_COLUMNS, DIMENSIONS, NAME_COLUMNS

ISO_PATTERN = r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(\.\d+)?(Z|[-+]\d\d:\d\d)?)?"
EPOCH_PATTERN = r"(?s)^/Date\((-?\d+).*\)/$"


def key(name: str) -> str:
    return f"regexp_replace(lower(coalesce({name}, '')), '[^0-9a-z]', '', 'g')"


def parties(label: str) -> str:
    keys = f"list_transform(string_split({label}, '; '), lambda piece: {key('piece')})"
    return f"list_distinct(list_filter({keys}, lambda party: party <> ''))"


def sum_amount_sql(amount: str = "amounttopay", only: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({only}), 0)::DECIMAL(38, 2)"


def pct_sql(part: str, total: str) -> str:
    return f"coalesce(100 * ({part})::DOUBLE / nullif({total}, 0)::DOUBLE, 0)"


def ids(only: str = "true") -> str:
    distinct_ids = (
        f"list(DISTINCT contractid::VARCHAR) FILTER (contractid IS NOT NULL AND {only})"
    )
    return f"coalesce(list_sort({distinct_ids}), [])"


def join_terms_sql(rows: str = "contract_rows") -> str:
    return f"""(SELECT c.*, t.term_name FROM {rows} c
        JOIN office_terms t ON c.dateofgrant::DATE BETWEEN t.date_from AND t.date_to)"""


def unpivot_sql(
    rows: str, columns: tuple[str, ...], name_column: str, value_column: str
) -> str:
    """Unpivot ``columns`` into one name/value row each, keeping all original columns of ``rows``."""
    names = ", ".join(f"'{column}'" for column in columns)
    return f"(SELECT *, unnest([{names}]) AS {name_column}, unnest([{', '.join(columns)}]) AS {value_column} FROM {rows})"


def unpivot_dimensions_sql(rows: str) -> str:
    return unpivot_sql(rows, DIMENSIONS, "dimension", "category")


def epoch_to_timestamp_sql(epoch: str) -> str:
    ms = (
        f"(CASE WHEN abs({epoch}) > 1000000000000 THEN {epoch} ELSE {epoch} * 1000 END)"
    )
    return f"(CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({ms}::BIGINT) END)"


def extract_epoch_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '{EPOCH_PATTERN}', 1) AS HUGEINT)"


def timestamp(text: str) -> str:
    return rf"""(CASE
        WHEN starts_with({text}, '/Date(') THEN {epoch_to_timestamp_sql(extract_epoch_sql(text))}
        WHEN regexp_matches({text}, '^0000|/0000$|[T ]24:') THEN NULL
        WHEN regexp_full_match({text}, '{ISO_PATTERN}')
            THEN try_cast(trim(regexp_replace({text}, '{ISO_PATTERN}', '\1 \2\3')) AS TIMESTAMP)
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d\d\d\d')
            THEN coalesce(try_strptime({text}, '%m/%d/%Y'), try_strptime({text}, '%d/%m/%Y'))
        END)"""


def label(text: str) -> str:
    items = f"(CASE WHEN json_type({text}) = 'ARRAY' THEN json_extract({text}, '$[*]') ELSE [json({text})] END)"
    name = """CASE WHEN json_type(item) = 'OBJECT'
        THEN coalesce(nullif(item ->> '$.Name', ''), item ->> '$.name') ELSE item ->> '$' END"""
    joined_names = f"list_aggregate(list_transform({items}, lambda item: {name}), 'string_agg', '; ')"
    return f"(CASE WHEN json_valid({text}) THEN {joined_names} ELSE {text} END)"


def normalized(rows: str = "raw_contracts") -> str:
    date_exprs = ", ".join(
        f"{timestamp(column)} AS {column}" for column in DATE_COLUMNS
    )
    return f"(SELECT * REPLACE ({label('contractors')} AS contractors, {date_exprs}) FROM {rows})"


def keyed(rows: str = "contract_rows") -> str:
    key_exprs = ", ".join(
        f"{key(column)} AS normalized_{column}" for column in NAME_COLUMNS
    )
    return f"(SELECT *, {key_exprs} FROM {rows})"


def merged(rows: str = "contract_rows", scope: str = "grant_year, ") -> str:
    count_exprs = ", ".join(
        f"count(*) OVER (PARTITION BY {scope}{name}) AS votes_{name}"
        for name in NAME_COLUMNS
    )
    canonical_exprs = ", ".join(
        f"""CASE WHEN normalized_{name} = '' THEN v.{name} ELSE first_value(v.{name})
            OVER (PARTITION BY {scope}normalized_{name} ORDER BY votes_{name} DESC, v.{name}) END AS {name}"""
        for name in NAME_COLUMNS
    )
    count_columns = ", ".join(f"votes_{name}" for name in NAME_COLUMNS)
    return f"(SELECT * EXCLUDE ({count_columns}) REPLACE ({canonical_exprs}) FROM (SELECT *, {count_exprs} FROM {keyed(rows)}) v)"


def components(edges: str) -> str:
    """Map each ``node`` to ``root``, the smallest node in its connected component. Edges must be bidirectional."""
    return f"""(WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT a, b FROM {edges}),
        reached(node, root) USING KEY (node) AS (
            SELECT DISTINCT a, a FROM links
            UNION ALL
            SELECT l.b, min(r.root) FROM reached r JOIN links l ON l.a = r.node
            JOIN recurring.reached known ON known.node = l.b AND r.root < known.root GROUP BY l.b)
        SELECT * FROM reached)"""
