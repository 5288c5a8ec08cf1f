SELECT lower(email) AS email_key,
       count(*) AS accounts,
       count(*) FILTER (email != lower(email)) AS with_capitals,
       min(cliente_id) AS first_cliente_id
FROM clientes
GROUP BY ALL
