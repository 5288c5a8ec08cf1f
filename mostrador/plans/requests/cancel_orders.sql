WITH requests AS (
    SELECT solicitud_id, pedido_id, row_number() OVER (PARTITION BY pedido_id ORDER BY emitida_en, solicitud_id) AS nth
    FROM (SELECT DISTINCT * FROM solicitudes WHERE tipo = 'cancelar')
), decided AS (
    SELECT solicitud_id, r.pedido_id,
        CASE
            WHEN p.pedido_id IS NULL THEN 'not_found'
            WHEN estado = 'entregado' THEN 'delivered'
            WHEN estado = 'cancelado' OR nth > 1 THEN 'already_cancelled'
            ELSE 'cancelled'
        END AS outcome
    FROM requests r
    LEFT JOIN pedidos p ON p.pedido_id = r.pedido_id
), counted AS (
    SELECT pedido_id, cantidad FROM items_pedido JOIN productos USING (producto_id) WHERE stock IS NOT NULL
)
SELECT solicitud_id, d.pedido_id, outcome, count(cantidad) AS lines_restored,
    coalesce(sum(cantidad), 0)::BIGINT AS units_restored
FROM decided d
LEFT JOIN counted c ON c.pedido_id = d.pedido_id AND outcome = 'cancelled'
GROUP BY ALL
