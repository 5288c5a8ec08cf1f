SELECT unnest(copies) AS copy_name, table_name, 'built' AS action, NULL::BIGINT AS changed_rows, row_count
FROM (
    SELECT ['productos_por_precio', 'productos_por_id', 'productos_por_stock_y_precio'], 'productos', count(*) FROM productos
    UNION ALL SELECT ['productos_por_puesto'], 'productos', count(*) FROM productos
    UNION ALL SELECT ['catalogo_tipado'], 'catalogo', count(*) FROM catalogo
    UNION ALL SELECT ['productos_disponibles'], 'productos', count(*) FROM productos WHERE activo AND stock > 0
    UNION ALL SELECT ['pedidos_por_fecha', 'pedidos_por_cliente', 'pedidos_por_id'], 'pedidos', count(*) FROM pedidos
    UNION ALL SELECT ['pedidos_pendientes'], 'pedidos', count(*) FROM pedidos WHERE estado = 'pendiente'
    UNION ALL SELECT ['items_por_fecha', 'items_por_producto', 'items_por_pedido'], 'items_pedido', count(*)
        FROM items_pedido
    UNION ALL SELECT ['pedidos_completos_por_fecha'], 'pedidos_completos', count(*) FROM pedidos_completos
    UNION ALL SELECT ['clientes_por_email'], 'clientes', count(*) FROM clientes
) sizes(copies, table_name, row_count)
