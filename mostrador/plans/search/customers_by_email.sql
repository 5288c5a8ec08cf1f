SELECT search_email, cliente_id, nombre, email, telefono, fecha_registro
FROM (SELECT DISTINCT cliente_email AS search_email FROM pedidos_completos)
JOIN clientes ON lower(email) = lower(search_email)
