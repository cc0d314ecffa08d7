"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

DEDUPLICATED_PHRASES = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

LINE_QUALITY = rf"""
WITH split AS (SELECT doc_id, source, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later AS run
    FROM words WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (SELECT * FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats) GROUP BY doc_id
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM split)
), lines AS (
    SELECT *, regexp_replace(trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' '),
                             '[0-9]+', '0', 'g') AS key
    FROM numbered WHERE key <> ''
), marked AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, key)
              > greatest(5, 0.005 * count(DISTINCT doc_id) OVER (PARTITION BY source)) AS removed
    FROM lines
), losses AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (removed) AS n_removed_lines,
           sum(length(line)) FILTER (removed) AS removed_chars, sum(length(line)) AS chars
    FROM marked GROUP BY doc_id
), remains AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS cleaned
    FROM numbered ANTI JOIN (SELECT doc_id, number FROM marked WHERE removed) USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 2 * coalesce(n_repeat_words, 0) > len(words) AS base_failed,
       NOT base_failed AND coalesce(2 * removed_chars <= chars, true) AS kept,
       coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(removed_chars, 0)::BIGINT AS removed_chars,
       sha256(coalesce(cleaned, '')) AS cleaned_sha256
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN losses USING (doc_id) LEFT JOIN remains USING (doc_id)
"""

_LETTER_RUNS = r"""(
    SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM documents)"""


def build_variants_sql(word_expr: str) -> str:
    """Build SQL that groups spelling variants of ``word_expr``, an expression over ``doc_id`` and lowercase ``word``."""
    return f"""
    WITH RECURSIVE words AS MATERIALIZED (
        SELECT spelled AS word, count(*) AS n FROM (SELECT {word_expr} AS spelled FROM {_LETTER_RUNS})
        WHERE length(spelled) >= 7 GROUP BY ALL HAVING n >= 2
    ), shortened AS MATERIALIZED (
        SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
        FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
    ), near AS (
        SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
        UNION SELECT s.word, w.word FROM shortened s JOIN words w ON w.word = s.rest
        UNION SELECT w.word, s.word FROM shortened s JOIN words w ON w.word = s.rest
    ), forms AS MATERIALIZED (
        SELECT w.word, w.n, count(o.word) AS n_near,
            first(o.word ORDER BY o.n DESC, o.word) FILTER (o.n >= 10 * w.n) AS form,
            max(o.n) FILTER (o.n >= 10 * w.n) AS form_n
        FROM words w LEFT JOIN near ON near.word = w.word LEFT JOIN words o ON o.word = near.other GROUP BY ALL
    ), chains AS (
        SELECT word, word AS root, form AS next FROM forms
        UNION ALL SELECT c.word, f.word, f.form FROM chains c JOIN forms f ON f.word = c.next
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next IS NULL
    """


VARIANT_SPELLINGS = build_variants_sql("word")
