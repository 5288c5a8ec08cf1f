SELECT producto_id, nombre, stock, activo
FROM productos
WHERE producto_id NOT IN (SELECT producto_id FROM items_pedido)
