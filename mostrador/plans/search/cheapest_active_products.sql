SELECT producto_id, nombre, precio, stock
FROM productos
WHERE activo
ORDER BY precio, producto_id
LIMIT 20
