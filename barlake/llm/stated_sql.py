"""DuckDB SQL that states what some of the corpus jobs return, over the same tables."""

# Word use of sources within each language: gaps between pairs, and the most telling terms.
SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
groups AS (SELECT DISTINCT lang, source FROM docs),
uses AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
grid AS (SELECT lang, source, term, coalesce(uses.n, 0)::HUGEINT AS n, kept.n::HUGEINT AS lang_n
         FROM groups JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 2) // (sum(n) OVER one + 2 * count(*) OVER one) AS p,
           1 + 1000000000 * (lang_n + 2) // (sum(lang_n) OVER one + 2 * count(*) OVER one) AS q
    FROM grid WINDOW one AS (PARTITION BY lang, source)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
"""

# The verdict on every page's URL, for the rules that the job applies.
URL_VERDICTS = r"""
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', ['host', 'path'], 's') AS p
    FROM pages),
urls AS (
    SELECT page_id, translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           p.path AS path
    FROM parts),
fitting AS (
    SELECT page_id, max_by(r.host || r.path, (length(r.host), length(r.path))) AS rule,
           max_by(verdict, (length(r.host), length(r.path))) AS verdict
    FROM urls u JOIN rules r
      ON ('.' || u.host).ends_with('.' || r.host) AND u.path.starts_with(r.path)
    GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN fitting USING (page_id)
"""
