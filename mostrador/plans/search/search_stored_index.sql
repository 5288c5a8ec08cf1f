WITH sources AS (
    SELECT {'product': producto_id, 'search': NULL::VARCHAR} AS id, nombre || ' ' || descripcion AS body FROM productos
    UNION
    SELECT {'product': NULL::BIGINT, 'search': name}, name
    FROM (SELECT unnest([producto1_nombre, producto2_nombre, producto3_nombre]) AS name FROM pedidos_completos)
    WHERE name IS NOT NULL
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
), lists AS (
    SELECT id, list(DISTINCT term) AS terms FROM terms GROUP BY id
)
SELECT s.body AS search_text, count(p.id.product) AS matches, min(p.id.product) AS producto_id
FROM sources s
LEFT JOIN lists wanted ON wanted.id.search = s.body
LEFT JOIN (FROM lists WHERE id.product IS NOT NULL) p ON list_has_all(p.terms, wanted.terms)
WHERE s.id.search IS NOT NULL
GROUP BY s.body
