WITH listed AS (
    SELECT 'price_range' AS search_name, * FROM productos WHERE precio >= 100 AND precio <= 500
    UNION ALL
    SELECT 'category_stock', * FROM productos WHERE categoria_id = 1 AND stock > 0
)
SELECT search_name, producto_id, row_number() OVER (PARTITION BY search_name ORDER BY precio, producto_id) AS place,
    nombre, precio, stock
FROM listed
