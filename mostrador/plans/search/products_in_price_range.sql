SELECT producto_id, nombre, precio, stock
FROM productos
WHERE precio >= 100 AND precio <= 500
ORDER BY precio, producto_id
