SELECT producto_id, nombre, count(*) AS num_ventas, sum(cantidad)::BIGINT AS total_unidades
FROM items_pedido
JOIN pedidos USING (pedido_id)
JOIN productos USING (producto_id)
WHERE fecha_pedido > TIMESTAMP '2025-12-02 00:00:00'
GROUP BY ALL
HAVING num_ventas > 10
