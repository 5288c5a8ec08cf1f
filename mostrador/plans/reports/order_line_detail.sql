SELECT i.item_id, i.pedido_id, c.nombre AS cliente, k.nombre AS categoria, a.nombre AS producto, i.cantidad,
    i.precio_unitario, i.subtotal
FROM items_pedido i
JOIN pedidos p USING (pedido_id)
JOIN clientes c USING (cliente_id)
JOIN productos a USING (producto_id)
LEFT JOIN categorias k USING (categoria_id)
