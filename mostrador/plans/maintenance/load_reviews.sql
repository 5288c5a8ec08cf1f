WITH checked AS (
    SELECT DISTINCT *,
        CASE
            WHEN producto_id IS NULL OR cliente_id IS NULL OR puntuacion IS NULL THEN 'missing_value'
            WHEN puntuacion < 1 OR puntuacion > 5 THEN 'bad_score'
            WHEN producto_id NOT IN (SELECT producto_id FROM productos) THEN 'unknown_product'
            WHEN cliente_id NOT IN (SELECT cliente_id FROM clientes) THEN 'unknown_customer'
        END AS refusal
    FROM resenas_recibidas
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY producto_id, cliente_id, refusal ORDER BY resena_id) AS nth
    FROM checked
)
SELECT resena_id, coalesce(refusal, CASE WHEN nth = 1 THEN 'accepted' ELSE 'duplicate' END) AS outcome, producto_id,
    cliente_id, puntuacion,
    coalesce(fecha, CASE WHEN outcome = 'accepted' THEN TIMESTAMP '2026-01-01 12:00:00' END) AS fecha
FROM ranked
