SELECT DISTINCT c.nombre, d.calle, d.ciudad
FROM pedidos p
JOIN clientes c ON c.cliente_id = p.cliente_id
JOIN direcciones d ON d.direccion_id = p.direccion_entrega_id
WHERE p.estado = 'enviado'
