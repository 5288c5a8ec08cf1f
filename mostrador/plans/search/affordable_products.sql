SELECT producto_id, nombre, precio, stock
FROM productos
WHERE activo AND stock > 0 AND precio < 200
ORDER BY precio, producto_id
