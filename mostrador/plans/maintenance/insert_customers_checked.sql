WITH offers AS (
    SELECT pedido_id, cliente_nombre AS nombre, cliente_email AS email, cliente_telefono AS telefono,
        CASE
            WHEN nombre IS NULL OR email IS NULL THEN 'missing_value'
            WHEN length(nombre) > 100 OR length(email) > 100 OR length(telefono) > 20 THEN 'too_long'
        END AS flaw
    FROM pedidos_completos
), decided AS (
    SELECT *, flaw IS NULL AND lower(email) NOT IN (SELECT lower(email) FROM clientes)
        AND row_number() OVER (PARTITION BY lower(email), flaw ORDER BY pedido_id) = 1 AS inserted
    FROM offers
)
SELECT pedido_id, CASE WHEN inserted THEN 'inserted' ELSE coalesce(flaw, 'duplicate_email') END AS outcome,
    CASE WHEN inserted THEN
        (SELECT coalesce(max(cliente_id), 0) FROM clientes)
        + row_number() OVER (PARTITION BY inserted ORDER BY pedido_id)
    END AS cliente_id,
    nombre, email, telefono, CASE WHEN inserted THEN TIMESTAMP '2026-01-01 12:00:00' END AS fecha_registro
FROM decided
