WITH bought AS (
    SELECT pedido_id, producto_id, count(*) OVER (PARTITION BY producto_id) AS orders
    FROM (SELECT DISTINCT pedido_id, producto_id FROM items_pedido)
)
SELECT a.producto_id AS producto_a, b.producto_id AS producto_b, count(*) AS orders_both, a.orders AS orders_a,
    b.orders AS orders_b
FROM bought a
JOIN bought b ON a.pedido_id = b.pedido_id AND a.producto_id < b.producto_id
GROUP BY ALL
HAVING orders_both >= 2
