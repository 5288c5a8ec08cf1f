WITH sound AS (
    SELECT DISTINCT resena_id, producto_id, cliente_id, producto_id IN (SELECT producto_id FROM productos) AS known
    FROM resenas_recibidas
    WHERE producto_id IS NOT NULL AND puntuacion BETWEEN 1 AND 5 AND cliente_id IN (SELECT cliente_id FROM clientes)
), counts AS (
    SELECT count(DISTINCT (producto_id, cliente_id)) FILTER (known) AS pairs, count(*) FILTER (known) AS of_known,
        count(*) AS of_any, (SELECT count(*) FROM productos) AS products
    FROM sound
)
SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS step,
    unnest(['applied', 'applied', 'applied', 'refused', 'applied', 'applied', 'applied', 'skipped']) AS outcome,
    unnest([pairs, pairs, of_known, of_known, of_known, of_any, NULL, NULL]) AS review_count,
    unnest([products, products, products, products, NULL, NULL, NULL, NULL]) AS product_count
FROM counts
