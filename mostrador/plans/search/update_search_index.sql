WITH sources AS (
    SELECT {'product': producto_id, 'is_new': false} AS id, nombre || ' ' || descripcion AS body FROM productos
    UNION ALL
    SELECT {'product': _id, 'is_new': true}, nombre || ' ' || descripcion FROM catalogo
), texts AS (
    -- DuckDB's lower() lacks Unicode's rule for a sigma at the end of a word.
    SELECT id, regexp_replace(body, '(\pL)Σ(\PL|$)', '\1ς\2', 'g') AS body
    FROM sources
), words AS (
    SELECT id, unnest(regexp_extract_all(strip_accents(lower(body)), '[\p{L}\p{Nd}]+')) AS word
    FROM texts
), singular AS (
    SELECT id, CASE WHEN length(word) > 3 AND word[-1] = 's' THEN word[:-2] ELSE word END AS word
    FROM words
    WHERE word NOT IN (
        'a', 'al', 'con', 'de', 'del', 'el', 'en', 'es', 'la', 'las', 'los', 'para', 'por', 'sin', 'su', 'tu',
        'un', 'una', 'y'
    )
), terms AS (
    SELECT id, CASE WHEN length(word) > 3 AND word[-1] IN ('a', 'e', 'o') THEN word[:-2] ELSE word END AS term
    FROM singular
), held AS (
    SELECT term, bool_or(NOT id.is_new) AS in_old, bool_or(id.is_new) AS in_new FROM terms GROUP BY term, id.product
)
SELECT term, count(*) FILTER (NOT in_old) AS added, count(*) FILTER (NOT in_new) AS removed,
    count(*) FILTER (in_new) AS product_count
FROM held
GROUP BY term
HAVING added + removed > 0
