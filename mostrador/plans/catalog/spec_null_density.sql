WITH counted AS (
    SELECT categoria_id, count(*) AS product_count,
        count(COLUMNS(* EXCLUDE (producto_id, nombre, descripcion, precio, stock, categoria_id, fecha_creacion, activo)))
    FROM productos
    GROUP BY categoria_id
)
SELECT categoria_id, column_name, product_count, product_count - filled AS null_count,
    (product_count - filled) / product_count AS null_share
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (categoria_id, product_count)) INTO NAME column_name VALUE filled)
