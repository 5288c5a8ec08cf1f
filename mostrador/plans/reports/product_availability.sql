SELECT producto_id, CASE WHEN stock = 0 THEN 'agotado' ELSE 'disponible' END AS availability, a.nombre,
    k.nombre AS categoria, precio, stock, a.descripcion
FROM productos a
JOIN categorias k USING (categoria_id)
WHERE stock = 0 OR (activo AND stock > 0)
