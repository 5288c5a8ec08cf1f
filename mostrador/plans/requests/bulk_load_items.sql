SELECT solicitud_id,
    (SELECT coalesce(max(item_id), 0) FROM items_pedido) + row_number() OVER (ORDER BY emitida_en, solicitud_id)
        AS item_id,
    pedido_id, producto_id, cantidad, importe AS precio_unitario, cantidad * importe::DECIMAL(20, 2) AS subtotal,
    pedido_id NOT IN (SELECT pedido_id FROM pedidos) OR producto_id NOT IN (SELECT producto_id FROM productos)
        AS orphan
FROM (SELECT DISTINCT * FROM solicitudes WHERE tipo = 'insertar_item')
WHERE pedido_id IS NOT NULL AND producto_id IS NOT NULL AND cantidad > 0 AND importe >= 0
