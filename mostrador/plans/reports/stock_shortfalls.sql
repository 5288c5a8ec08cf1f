SELECT producto_id, p.nombre, stock, count(*) AS requests, sum(cantidad)::BIGINT AS units_wanted,
    units_wanted - stock AS units_short
FROM (SELECT DISTINCT * FROM solicitudes WHERE tipo IN ('agregar_item', 'insertar_item') AND cantidad > 0)
JOIN productos p USING (producto_id)
GROUP BY producto_id, p.nombre, stock
HAVING units_short > 0
