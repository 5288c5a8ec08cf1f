SELECT date_trunc('month', fecha_pedido)::DATE AS order_month, estado, count(DISTINCT pedido_id) AS order_count,
    count(item_id) AS line_count, coalesce(sum(cantidad), 0)::BIGINT AS unidades, coalesce(sum(subtotal), 0) AS ingresos
FROM pedidos
LEFT JOIN items_pedido USING (pedido_id)
GROUP BY ALL
