SELECT *
FROM pedidos
WHERE fecha_pedido > TIMESTAMP '2025-12-02 12:00:00'
