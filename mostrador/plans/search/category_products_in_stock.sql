SELECT producto_id, nombre, precio, stock
FROM productos
WHERE categoria_id = 1 AND stock > 0
ORDER BY precio, producto_id
