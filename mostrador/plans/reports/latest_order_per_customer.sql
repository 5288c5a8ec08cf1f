SELECT cliente_id, email, pedido_id, fecha_pedido, total, estado
FROM pedidos
JOIN clientes USING (cliente_id)
QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY fecha_pedido DESC NULLS LAST, pedido_id DESC) = 1
