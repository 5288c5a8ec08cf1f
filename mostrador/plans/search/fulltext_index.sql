WITH texts AS (
    -- DuckDB's lower() lacks Unicode's rule for a sigma at the end of a word.
    SELECT producto_id AS id, regexp_replace(nombre || ' ' || descripcion, '(\pL)Σ(\PL|$)', '\1ς\2', 'g') AS body
    FROM productos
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
)
SELECT term, count(DISTINCT id) AS product_count, count(*) AS occurrences
FROM terms
GROUP BY term
