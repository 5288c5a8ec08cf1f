WITH customers AS (
    SELECT cliente_email, row_number() OVER (ORDER BY cliente_email) AS cliente_id
    FROM pedidos_completos
    WHERE cliente_email IS NOT NULL AND cliente_nombre IS NOT NULL
    GROUP BY cliente_email
)
SELECT pedido_id,
    CASE
        WHEN cliente_email IS NULL OR cliente_nombre IS NULL THEN 'no_customer'
        WHEN total IS NULL OR total < 0 THEN 'bad_total'
        WHEN estado NOT IN ('pendiente', 'procesando', 'enviado', 'entregado', 'cancelado') THEN 'bad_state'
        ELSE 'migrated'
    END AS outcome,
    CASE WHEN outcome = 'migrated' THEN customers.cliente_id END AS cliente_id, fecha_pedido, total, estado
FROM pedidos_completos
LEFT JOIN customers USING (cliente_email)
