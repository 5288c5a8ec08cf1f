SELECT dense_rank() OVER (ORDER BY cliente_email) AS cliente_id, cliente_email AS email, cliente_nombre AS nombre,
    cliente_telefono AS telefono, pedido_id AS source_pedido_id
FROM pedidos_completos
WHERE cliente_email IS NOT NULL AND cliente_nombre IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cliente_email ORDER BY fecha_pedido NULLS LAST, pedido_id) = 1
