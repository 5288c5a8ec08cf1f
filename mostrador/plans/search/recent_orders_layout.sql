SELECT row_number() OVER (ORDER BY fecha_pedido DESC, pedido_id DESC) AS place, pedido_id, nombre AS cliente, email,
    fecha_pedido, total, estado
FROM pedidos
JOIN clientes USING (cliente_id)
WHERE fecha_pedido > TIMESTAMP '2025-12-02 00:00:00'
QUALIFY place <= 100
