SELECT producto_id, nombre, precio
FROM productos
QUALIFY precio * count(*) OVER () > sum(precio) OVER ()
