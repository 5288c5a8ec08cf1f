WITH entries AS (
    SELECT 'cheapest_active' AS query_name, 20 AS places, producto_id AS row_id, nombre, precio, NULL AS row_count
    FROM productos WHERE activo
    UNION ALL
    SELECT 'category_cheapest', 100, producto_id, nombre, precio, NULL FROM productos WHERE categoria_id = 1
    UNION ALL
    SELECT 'busiest_customers', 10, cliente_id, nombre, NULL, count(pedido_id)
    FROM clientes LEFT JOIN pedidos USING (cliente_id) GROUP BY cliente_id, nombre
    UNION ALL
    SELECT 'recent_sales', NULL, producto_id, nombre, NULL, count(*)
    FROM productos JOIN items_pedido USING (producto_id) JOIN pedidos USING (pedido_id)
    WHERE fecha_pedido > TIMESTAMP '2025-12-02' GROUP BY producto_id, nombre HAVING count(*) > 10
)
SELECT query_name, row_number() OVER (PARTITION BY query_name ORDER BY precio, row_count DESC, row_id) AS place,
       row_id, nombre, precio, row_count
FROM entries
QUALIFY places IS NULL OR place <= places
