SELECT k.categoria_id, k.nombre AS categoria, count(*) AS product_count,
    count(*) FILTER (stock = 0) AS sold_out, count(*) FILTER (stock = 0) = count(*) AS all_sold_out
FROM categorias k
JOIN productos USING (categoria_id)
GROUP BY k.categoria_id, k.nombre
HAVING sold_out > 0
