SELECT 'text_search' AS query_name, count(*) AS matches
FROM productos
WHERE contains(nombre, 'laptop') OR contains(descripcion, 'laptop')
UNION ALL
SELECT 'name_search', count(*) FROM productos WHERE contains(lower(nombre), 'gaming')
UNION ALL
SELECT 'price_range', count(*) FROM productos WHERE precio >= 100 AND precio <= 500
UNION ALL
SELECT 'category_stock', count(*) FROM productos WHERE categoria_id = 1 AND stock > 0
UNION ALL
SELECT 'recent_legacy_orders', count(*) FROM pedidos_completos WHERE fecha_pedido > TIMESTAMP '2025-12-02 00:00:00'
UNION ALL
SELECT 'recent_orders', count(*) FROM pedidos WHERE fecha_pedido > TIMESTAMP '2025-12-02 12:00:00'
