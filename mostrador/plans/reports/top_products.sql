WITH sold AS (
    SELECT producto_id, sum(cantidad)::BIGINT AS unidades_vendidas, sum(subtotal) AS ingresos_totales
    FROM items_pedido
    GROUP BY producto_id
)
SELECT row_number() OVER (ORDER BY unidades_vendidas DESC, producto_id) AS place, producto_id, a.nombre,
    k.nombre AS categoria, unidades_vendidas, ingresos_totales
FROM sold
JOIN productos a USING (producto_id)
JOIN categorias k USING (categoria_id)
QUALIFY place <= 10
