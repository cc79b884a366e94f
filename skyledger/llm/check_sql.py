"""DuckDB reference SQL for the corpus queries, as far as SQL can express them. Tests compare the results of both."""


def _words(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


_LOWER_WORDS = _words(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

QUALITY_VERDICTS_SQL = f"""
WITH texts AS (SELECT doc_id, [source] AS host, coalesce(text, '') AS text, {_words("text")} AS words FROM documents),
lines AS (
    SELECT *, len({_words("line")}) AS n_words,
        regexp_replace(lower(array_to_string({_words("line")}, ' ')), '[0-9]+', '0', 'g') AS plain
    FROM (
        SELECT doc_id, host, md5(text) AS content, unnest(split(text, chr(10))) AS line,
            generate_subscripts(split(text, chr(10)), 1)::INT - 1 AS number
        FROM texts
    ) WHERE n_words > 0
),
frequent AS (SELECT host, plain FROM lines GROUP BY host, plain HAVING count(DISTINCT content) > 5),
shared AS (FROM lines JOIN frequent USING (host, plain)),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
        range(3) steps(step)
    GROUP BY doc_id
),
stripped AS (
    SELECT doc_id, len(words) AS size, at_stake, size >= 50 AND 100 * coalesce(repeated, 0) <= 50 * size AS sound,
        sound AND size - at_stake >= 50 AND 100 * at_stake <= 70 * size AS passes
    FROM texts JOIN (SELECT doc_id, sum(n_words) AS at_stake FROM shared GROUP BY doc_id) USING (doc_id)
        LEFT JOIN repeats USING (doc_id)
),
copied AS (
    SELECT host, plain, count(DISTINCT content) FILTER (passes) AS passing FROM shared JOIN stripped USING (doc_id)
    GROUP BY host, plain HAVING passing < 5 AND 2 * passing < count(DISTINCT content)
),
copies AS (
    SELECT doc_id, sum(n_words) AS saved FROM shared JOIN copied USING (host, plain) JOIN stripped USING (doc_id)
    WHERE sound AND NOT passes GROUP BY doc_id, size, at_stake
    HAVING size - at_stake + saved >= 50 AND 100 * (at_stake - saved) <= 70 * size
),
keepers AS (
    SELECT host, plain, first(content ORDER BY saved DESC, content DESC) AS content
    FROM shared JOIN copied USING (host, plain) JOIN copies USING (doc_id) GROUP BY host, plain
),
removed AS (
    SELECT doc_id, sum(n_words)::BIGINT AS lost, list(number ORDER BY number) AS numbers
    FROM shared ANTI JOIN keepers USING (host, plain, content) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    (SELECT count(*) - count(DISTINCT line) FROM lines WHERE lines.doc_id = texts.doc_id) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND coalesce(n_words - lost >= 50 AND 100 * lost <= 70 * n_words, true) AS kept,
    coalesce(lost, 0) AS n_removed_words, coalesce(numbers, []) AS removed_lines
FROM texts LEFT JOIN removed USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING
    ) AS shingle
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
        FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents)
    ) QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS found FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON found = one
)
SELECT doc_id, n_shingles, min(found) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
