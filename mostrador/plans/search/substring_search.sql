SELECT 'laptop' AS search_text, producto_id, nombre
FROM productos
WHERE contains(nombre, 'laptop') OR contains(descripcion, 'laptop')
UNION ALL
SELECT 'gaming', producto_id, nombre FROM productos WHERE contains(lower(nombre), 'gaming')
