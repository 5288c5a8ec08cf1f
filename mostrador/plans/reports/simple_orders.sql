SELECT pedido_id, cliente_id, fecha_pedido, total, estado
FROM pedidos
