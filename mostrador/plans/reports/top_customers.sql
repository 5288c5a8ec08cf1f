WITH figures AS (
    SELECT c.cliente_id, c.nombre, count(p.pedido_id) AS total_pedidos,
        sign(sum(p.total))
        * ((2 * abs((sum(p.total) * 100)::HUGEINT) + count(p.total)) // nullif(2 * count(p.total), 0))::BIGINT * 0.01
        AS ticket_promedio
    FROM clientes c
    LEFT JOIN pedidos p USING (cliente_id)
    GROUP BY c.cliente_id, c.nombre
)
SELECT 'orders' AS board, row_number() OVER (ORDER BY total_pedidos DESC, cliente_id) AS place, *
FROM figures
QUALIFY place <= 10
UNION ALL
SELECT 'ticket', row_number() OVER (ORDER BY ticket_promedio DESC, cliente_id) AS place, *
FROM figures
WHERE ticket_promedio IS NOT NULL
QUALIFY place = 1
