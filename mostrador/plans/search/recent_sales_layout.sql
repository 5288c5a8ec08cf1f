SELECT producto_id,
       count(*) AS line_count,
       sum(cantidad)::BIGINT AS unidades,
       sum(subtotal)::DECIMAL(20, 2) AS ingresos
FROM items_pedido
WHERE pedido_id IN (SELECT pedido_id FROM pedidos WHERE fecha_pedido > TIMESTAMP '2025-12-02')
GROUP BY producto_id
