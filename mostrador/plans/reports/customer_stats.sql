-- The mean is rounded in whole cents, since dividing decimals would give a floating-point number.
SELECT c.cliente_id, c.nombre, c.email, count(p.pedido_id) AS total_pedidos, sum(p.total) AS total_gastado,
    sign(sum(p.total))
        * ((2 * abs((sum(p.total) * 100)::HUGEINT) + count(p.total)) // nullif(2 * count(p.total), 0))::BIGINT * 0.01
        AS ticket_promedio,
    max(p.fecha_pedido) AS ultimo_pedido
FROM clientes c
LEFT JOIN pedidos p USING (cliente_id)
GROUP BY c.cliente_id, c.nombre, c.email
