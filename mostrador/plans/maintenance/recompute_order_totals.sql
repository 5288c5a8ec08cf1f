SELECT pedido_id, count(item_id) AS line_count, total AS total_anterior, coalesce(sum(subtotal), 0) AS total_zeroing,
    coalesce(sum(subtotal), total) AS total_matched
FROM pedidos
LEFT JOIN items_pedido USING (pedido_id)
GROUP BY pedido_id, total
HAVING total <> total_zeroing
