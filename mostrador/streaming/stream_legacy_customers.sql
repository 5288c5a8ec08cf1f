SELECT cliente_email AS email, cliente_nombre AS nombre, cliente_telefono AS telefono, pedido_id AS first_pedido_id,
    count(*) OVER buyer AS order_count, max(fecha_pedido) OVER buyer AS ultimo_pedido
FROM pedidos_completos
WHERE cliente_email IS NOT NULL AND cliente_nombre IS NOT NULL
WINDOW buyer AS (PARTITION BY cliente_email)
QUALIFY row_number() OVER (PARTITION BY cliente_email ORDER BY fecha_pedido NULLS LAST, pedido_id) = 1
