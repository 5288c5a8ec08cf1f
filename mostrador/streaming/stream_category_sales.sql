SELECT categoria_id, fecha_pedido::DATE AS order_day, k.nombre AS categoria, count(*) AS line_count,
    sum(cantidad)::BIGINT AS unidades, sum(subtotal) AS ingresos
FROM items_pedido
JOIN pedidos USING (pedido_id)
JOIN productos USING (producto_id)
JOIN categorias k USING (categoria_id)
WHERE fecha_pedido IS NOT NULL
GROUP BY ALL
