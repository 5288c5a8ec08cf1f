SELECT r.cliente_id, c.cliente_id IS NOT NULL AS erased,
    (SELECT count(*) FROM pedidos p WHERE p.cliente_id = c.cliente_id) AS orders_deleted,
    (SELECT count(*) FROM items_pedido JOIN pedidos p USING (pedido_id) WHERE p.cliente_id = c.cliente_id)
        AS lines_deleted,
    (SELECT count(*) FROM direcciones d WHERE d.cliente_id = c.cliente_id) AS addresses_deleted
FROM (SELECT DISTINCT cliente_id FROM solicitudes WHERE tipo = 'borrar_cliente' AND cliente_id IS NOT NULL) r
LEFT JOIN clientes c ON c.cliente_id = r.cliente_id
