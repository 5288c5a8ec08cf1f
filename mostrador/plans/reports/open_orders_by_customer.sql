SELECT pedido_id, cliente_id, fecha_pedido AS fecha, total, estado,
    (SELECT count(*) FROM items_pedido i WHERE i.pedido_id = p.pedido_id) AS total_items
FROM pedidos p
WHERE estado <> 'cancelado' AND estado <> 'entregado'
