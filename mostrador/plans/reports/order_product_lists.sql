WITH texts AS (
    SELECT pedido_id, string_agg(concat(nombre, ' x', cantidad), ', ' ORDER BY nombre, item_id) AS productos
    FROM items_pedido
    JOIN productos USING (producto_id)
    GROUP BY pedido_id
)
SELECT pedido_id, cliente_id, nombre AS cliente, fecha_pedido, estado, total, texts.productos
FROM pedidos
JOIN clientes USING (cliente_id)
JOIN texts USING (pedido_id)
