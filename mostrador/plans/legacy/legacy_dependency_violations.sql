WITH pairs (dependent_column, determinant, dependent) AS (
    SELECT 'cliente_nombre', cliente_email, cliente_nombre FROM pedidos_completos
    UNION ALL
    SELECT 'cliente_telefono', cliente_email, cliente_telefono FROM pedidos_completos
    UNION ALL
    SELECT 'cliente_ciudad', cliente_codigo_postal, cliente_ciudad FROM pedidos_completos
    UNION ALL
    SELECT 'categoria_nombre', categoria_id::VARCHAR, categoria_nombre FROM productos_bad
)
SELECT dependent_column, determinant, count(DISTINCT dependent) AS variants, count(*) AS row_count
FROM pairs
WHERE determinant IS NOT NULL
GROUP BY ALL
HAVING variants >= 2
