WITH buyers AS (
    SELECT lower(cliente_email) AS email_key, cliente_email, cliente_nombre, cliente_telefono
    FROM pedidos_completos
    WHERE cliente_email IS NOT NULL AND cliente_nombre IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY fecha_pedido NULLS LAST, pedido_id) = 1
)
SELECT email_key, false AS inserted, cliente_id, email, nombre, telefono
FROM buyers
JOIN clientes ON lower(email) = email_key
QUALIFY cliente_id = min(cliente_id) OVER (PARTITION BY email_key)
UNION ALL
SELECT email_key, true, (SELECT coalesce(max(cliente_id), 0) FROM clientes) + row_number() OVER (ORDER BY email_key),
    cliente_email, cliente_nombre, cliente_telefono
FROM buyers
WHERE email_key NOT IN (SELECT lower(email) FROM clientes)
