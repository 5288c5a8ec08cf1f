WITH used AS (
    SELECT *, row_number() OVER (PARTITION BY cliente_email ORDER BY fecha_pedido NULLS LAST, pedido_id) AS nth
    FROM pedidos_completos
    WHERE cliente_email IS NOT NULL AND cliente_nombre IS NOT NULL
        AND cliente_direccion IS NOT NULL AND cliente_ciudad IS NOT NULL
)
SELECT min_by(pedido_id, nth) AS source_pedido_id, cliente_email AS email, cliente_direccion AS calle,
    cliente_ciudad AS ciudad, cliente_codigo_postal AS codigo_postal, min(nth) = 1 AS es_principal,
    count(*) AS times_used
FROM used
GROUP BY ALL
