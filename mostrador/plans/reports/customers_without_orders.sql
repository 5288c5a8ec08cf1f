SELECT cliente_id, nombre, email, fecha_registro
FROM clientes
WHERE cliente_id NOT IN (SELECT cliente_id FROM pedidos)
