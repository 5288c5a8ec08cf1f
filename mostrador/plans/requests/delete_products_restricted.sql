WITH requested AS (
    SELECT DISTINCT producto_id, producto_id IN (SELECT producto_id FROM productos) AS known,
        (SELECT count(*) FROM items_pedido i WHERE i.producto_id = s.producto_id) AS lines,
        (SELECT count(*) FROM producto_atributos a WHERE a.producto_id = s.producto_id) AS attributes
    FROM solicitudes s
    WHERE tipo = 'borrar_producto' AND producto_id IS NOT NULL
)
SELECT producto_id,
    CASE WHEN NOT known THEN 'not_found' WHEN lines > 0 THEN 'restricted' ELSE 'deleted' END AS outcome,
    CASE WHEN known THEN lines ELSE 0 END AS blocking_lines,
    CASE WHEN outcome = 'deleted' THEN attributes ELSE 0 END AS attributes_deleted
FROM requested
