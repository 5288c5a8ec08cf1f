WITH holders (rule_name, shared_value, id) AS (
    SELECT 'email', lower(email), cliente_id FROM clientes
    UNION ALL
    SELECT 'product_name', nombre, producto_id FROM productos
)
SELECT rule_name, shared_value, count(*) AS row_count, min(id) AS lowest_id, max(id) AS highest_id
FROM holders
GROUP BY ALL
HAVING row_count >= 2
