SELECT producto_id, nombre, precio, stock
FROM productos
WHERE contains(nombre, 'laptop') OR contains(descripcion, 'laptop')
