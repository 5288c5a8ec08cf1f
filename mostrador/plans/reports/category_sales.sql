SELECT k.categoria_id, k.nombre AS categoria, count(DISTINCT p.pedido_id) AS pedidos_con_esta_categoria,
    sum(cantidad)::BIGINT AS unidades_vendidas, sum(subtotal) AS ingresos
FROM items_pedido i
JOIN productos USING (producto_id)
LEFT JOIN pedidos p ON p.pedido_id = i.pedido_id
RIGHT JOIN categorias k USING (categoria_id)
GROUP BY ALL
