WITH source AS (
    SELECT *
    FROM productos_bad
    WHERE nombre IS NOT NULL AND precio > 0 AND coalesce(stock, 0) >= 0
    QUALIFY producto_id = max(producto_id) OVER (PARTITION BY nombre)
)
SELECT a.producto_id, false AS inserted, nombre, s.precio, coalesce(s.stock, a.stock) AS stock, a.categoria_id, a.activo
FROM productos a
JOIN source s USING (nombre)
UNION ALL
SELECT (SELECT coalesce(max(producto_id), 0) FROM productos) + row_number() OVER (ORDER BY producto_id), true, nombre,
    precio, coalesce(stock, 0), (SELECT min(k.categoria_id) FROM categorias k WHERE k.nombre = s.categoria_nombre),
    coalesce(activo, true)
FROM source s
WHERE nombre NOT IN (SELECT nombre FROM productos)
