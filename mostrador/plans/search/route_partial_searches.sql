WITH hits AS (
    SELECT 1 AS search_no, precio AS amount FROM productos WHERE activo AND stock > 5
    UNION ALL SELECT 2, precio FROM productos WHERE activo AND stock >= 0
    UNION ALL SELECT 3, precio FROM productos WHERE activo AND stock >= 1 AND precio < 200
    UNION ALL SELECT 4, precio FROM productos WHERE activo AND (stock > 5 OR stock IS NULL)
    UNION ALL SELECT 5, precio FROM productos WHERE activo AND stock IN (1, 2, 3)
    UNION ALL SELECT 6, precio FROM productos WHERE stock > 5
    UNION ALL SELECT 7, total FROM pedidos WHERE estado = 'pendiente' AND fecha_pedido > TIMESTAMP '2025-12-02'
    UNION ALL SELECT 8, total FROM pedidos WHERE estado IN ('pendiente', 'procesando')
    UNION ALL SELECT 9, total FROM pedidos WHERE estado = 'pendiente' OR estado IS NULL
)
SELECT search_no::INTEGER AS search_no,
       CASE WHEN search_no IN (1, 3, 5) THEN 'available' WHEN search_no = 7 THEN 'pending' ELSE 'full' END AS source,
       count(amount) AS matches,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
FROM range(1, 10) searches(search_no) LEFT JOIN hits USING (search_no)
GROUP BY search_no
