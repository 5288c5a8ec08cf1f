WITH accounts AS (
    SELECT cliente_id, email, lower(email) AS email_key,
           min(cliente_id) OVER (PARTITION BY lower(email)) AS kept_id,
           (SELECT count(*) FROM pedidos WHERE pedidos.cliente_id = clientes.cliente_id) AS orders,
           (SELECT count(*) FROM direcciones WHERE direcciones.cliente_id = clientes.cliente_id) AS addresses
    FROM clientes
)
SELECT cliente_id, email, email_key, kept_id,
       orders AS orders_before,
       if(cliente_id = kept_id, sum(orders) OVER merged, 0)::BIGINT AS orders_after,
       addresses AS addresses_before,
       if(cliente_id = kept_id, sum(addresses) OVER merged, 0)::BIGINT AS addresses_after
FROM accounts
WINDOW merged AS (PARTITION BY kept_id)
