WITH sized AS (
    SELECT p.pedido_id, c.nombre AS cliente, c.email, p.fecha_pedido, p.total, p.estado,
        (SELECT count(*) FROM items_pedido i WHERE i.pedido_id = p.pedido_id) AS total_items
    FROM pedidos p
    JOIN clientes c USING (cliente_id)
)
SELECT *, format('Cliente: {} | Items: {} | Total: ${}', cliente, total_items, total::VARCHAR) AS resumen
FROM sized
