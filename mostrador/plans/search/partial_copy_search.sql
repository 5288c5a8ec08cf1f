SELECT 'available_under_200' AS search_name, producto_id AS row_id, precio AS amount
FROM productos
WHERE activo AND stock > 0 AND precio < 200
UNION ALL
SELECT 'all_under_200', producto_id, precio FROM productos WHERE precio < 200
UNION ALL
SELECT 'pending_orders', pedido_id, total FROM pedidos WHERE estado = 'pendiente'
