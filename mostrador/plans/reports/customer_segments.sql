SELECT c.cliente_id, c.nombre, count(p.pedido_id) AS total_pedidos, coalesce(sum(p.total), 0) AS total_gastado,
    CASE WHEN sum(p.total) >= 1000 THEN 'VIP' WHEN sum(p.total) >= 200 THEN 'Regular' ELSE 'Nuevo' END AS segmento,
    (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(c.fecha_registro)) // 86400000000 AS dias_desde_registro
FROM clientes c
LEFT JOIN pedidos p USING (cliente_id)
GROUP BY c.cliente_id, c.nombre, c.fecha_registro
