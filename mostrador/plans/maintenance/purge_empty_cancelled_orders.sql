SELECT pedido_id, cliente_id, fecha_pedido, total
FROM pedidos
WHERE estado = 'cancelado' AND pedido_id NOT IN (SELECT pedido_id FROM items_pedido)
