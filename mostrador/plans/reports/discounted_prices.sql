SELECT producto_id, a.nombre, k.nombre AS categoria, precio AS precio_original,
    round(precio * 0.85, 2) AS precio_con_descuento
FROM productos a
LEFT JOIN categorias k USING (categoria_id)
WHERE activo
