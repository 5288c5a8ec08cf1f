SELECT pedido_id, cliente_id, fecha_pedido, total, count(item_id) AS line_count
FROM pedidos
LEFT JOIN items_pedido USING (pedido_id)
WHERE estado = 'entregado' AND fecha_pedido < TIMESTAMP '2025-10-03 00:00:00'
GROUP BY ALL
