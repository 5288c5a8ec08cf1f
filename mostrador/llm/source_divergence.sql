WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS lang_uses FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counted AS (
    SELECT lang, source, term, lang_uses, count(doc)::HUGEINT AS uses
    FROM sources JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT lang, source, term, uses,
           1 + 1000000000 * (uses + 1) // sum(uses + 1) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * (lang_uses + 1) // sum(lang_uses + 1) OVER (PARTITION BY lang, source) AS q
    FROM counted
), costs AS (
    SELECT own.lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own JOIN shares other USING (lang, term)
    GROUP BY ALL
), parts AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item, coalesce(value, 0) AS value
    FROM sources own
    JOIN sources other ON other.lang = own.lang AND other.source != own.source
    LEFT JOIN costs ON costs.lang = own.lang AND costs.source = own.source AND costs.item = other.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
