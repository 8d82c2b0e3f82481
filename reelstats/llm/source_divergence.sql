-- How far the sources of each language differ in their terms: every pair of sources, and the terms that
-- a source uses more than its language does. Input: documents (lang, source, text).
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sizes AS (SELECT lang, count(*) AS n_terms FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
grid AS (
    SELECT lang, source, term, coalesce(n, 0) AS n,
        sum(coalesce(n, 0)) OVER (PARTITION BY lang, source) + n_terms AS total,
        sum(coalesce(n, 0)) OVER (PARTITION BY lang, term) AS lang_n,
        sum(coalesce(n, 0)) OVER (PARTITION BY lang) + n_terms AS lang_total
    FROM sources JOIN kept USING (lang) JOIN sizes USING (lang) LEFT JOIN counts USING (lang, source, term)
),
shares AS (
    SELECT lang, source, term, n,
        1 + (1000000000 * (n + 1)::HUGEINT) // total::HUGEINT AS p,
        1 + (1000000000 * (lang_n + 1)::HUGEINT) // lang_total::HUGEINT AS lang_p
    FROM grid
),
pair_sums AS (
    SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source != b.source GROUP BY ALL
),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN pair_sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - lang_p) * (p - lang_p)) // lang_p FROM shares WHERE n > 0 AND p > lang_p
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
