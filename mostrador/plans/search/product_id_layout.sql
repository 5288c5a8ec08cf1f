SELECT producto_id, productos.nombre, precio, count(DISTINCT solicitud_id) AS requests, min(importe) AS lowest_offer
FROM productos JOIN solicitudes USING (producto_id)
WHERE tipo = 'precio'
GROUP BY ALL
