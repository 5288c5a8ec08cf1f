SELECT search_name, producto_id, nombre, precio, stock
FROM (
    SELECT 'sold_out' AS search_name, * FROM productos WHERE stock = 0
    UNION ALL SELECT 'low_stock', * FROM productos WHERE stock BETWEEN 1 AND 9
    UNION ALL SELECT 'costly', * FROM productos WHERE precio >= 1000
    UNION ALL SELECT 'low_stock_mid_price', * FROM productos WHERE stock BETWEEN 1 AND 9 AND precio BETWEEN 100 AND 500
)
