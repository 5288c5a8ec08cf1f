WITH offers AS (
    SELECT producto_id, unnest(['vram_gb', 'tdp_watts']) AS atributo, unnest(['8', '200']) AS offered
    FROM productos
    WHERE categoria_id = 8
)
SELECT producto_id, atributo, coalesce(valor, offered) AS valor, valor IS NULL AS inserted
FROM offers
LEFT JOIN producto_atributos USING (producto_id, atributo)
