"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""


def _build_ngrams_sql(n: int) -> str:
    """Build SQL for the n-gram starting at each zero-based index (``place``) of ``texts.words``."""
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER in_order" for offset in range(n))
    return f"""
    SELECT doc_id, n_words, place, concat_ws(' ', {lead_exprs}) AS ngram
    FROM (SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place,
                 unnest(words) AS word
          FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    """


QUALITY_COUNTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (SELECT * FROM ({_build_ngrams_sql(5)}) WHERE place + 5 <= n_words),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, ngram) > 1),
         range(5) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

SIMILAR_DOCUMENT_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
postings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, ngram AS shingle FROM ({_build_ngrams_sql(5)})
          WHERE place = 0 OR place + 5 <= n_words)
),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) = greatest(x.size, y.size) AS same
    FROM postings x JOIN postings y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT doc_id, (SELECT count(*) FROM postings p WHERE p.doc_id = d.doc_id) AS n_shingles,
       coalesce((SELECT min(b) FROM reach WHERE a = doc_id), doc_id) AS component_id,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND same), doc_id) AS set_id
FROM documents d
"""

COMMON_LICENSE_MENTIONS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM ({_build_ngrams_sql(4)})
    JOIN (VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
                 ('cc by ', 'cc-by'), ('mit license ', 'mit')) phrases(phrase, label)
      ON starts_with(ngram || ' ', phrase)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""
