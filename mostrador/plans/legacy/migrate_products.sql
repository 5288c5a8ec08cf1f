WITH numbered AS (
    SELECT * REPLACE (
        CASE WHEN categoria_nombre IS NOT NULL THEN dense_rank() OVER (ORDER BY categoria_nombre NULLS LAST) END
            AS categoria_id
    )
    FROM productos_bad
)
SELECT *
FROM numbered
WHERE nombre IS NOT NULL AND precio > 0 AND coalesce(stock, 0) >= 0
