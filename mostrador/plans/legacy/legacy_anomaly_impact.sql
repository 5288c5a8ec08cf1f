SELECT cliente_email, count(*) AS rows_to_update,
    count(*) FILTER (estado = 'entregado' AND fecha_pedido < TIMESTAMP '2025-10-03 00:00:00') AS rows_purged,
    rows_purged = rows_to_update AS lost
FROM pedidos_completos
WHERE cliente_email IS NOT NULL
GROUP BY cliente_email
