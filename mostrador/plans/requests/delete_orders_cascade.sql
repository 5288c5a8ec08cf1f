SELECT r.pedido_id, p.pedido_id IS NOT NULL AS deleted, count(item_id) AS lines_deleted,
    coalesce(sum(subtotal), 0) AS amount_deleted
FROM (SELECT DISTINCT pedido_id FROM solicitudes WHERE tipo = 'borrar_pedido' AND pedido_id IS NOT NULL) r
LEFT JOIN pedidos p ON p.pedido_id = r.pedido_id
LEFT JOIN items_pedido i ON i.pedido_id = p.pedido_id
GROUP BY ALL
