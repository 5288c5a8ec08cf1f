WITH grouped AS (
    SELECT * EXCLUDE (pedido_id), list(pedido_id ORDER BY pedido_id) AS ids
    FROM pedidos_completos
    GROUP BY ALL
)
SELECT unnest(ids[2:]) AS pedido_id, ids[1] AS first_pedido_id, cliente_email, fecha_pedido, total
FROM grouped
