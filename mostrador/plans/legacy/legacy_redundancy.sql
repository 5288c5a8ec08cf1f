SELECT row_number() OVER (ORDER BY count(*) DESC, cliente_email) AS place, cliente_email, count(*) AS num_pedidos,
    (SELECT count(*) FROM pedidos_completos) AS total_filas,
    count(*) OVER () AS clientes_unicos,
    (SELECT count(*) FROM pedidos_completos) - count(*) OVER () AS filas_redundantes
FROM pedidos_completos
WHERE cliente_email IS NOT NULL
GROUP BY cliente_email
QUALIFY place <= 10
