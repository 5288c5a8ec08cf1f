WITH attributes AS (
    SELECT *, CASE WHEN regexp_full_match(valor, ' *[+-]?[0-9]+ *') THEN try_cast(valor AS INTEGER) END AS number
    FROM producto_atributos
), gpus AS (
    SELECT 'gpus' AS search_name, p.producto_id, nombre, precio, a.valor AS vram_gb, b.valor AS tdp_watts
    FROM productos p
    JOIN attributes a ON a.producto_id = p.producto_id AND a.atributo = 'vram_gb'
    JOIN attributes b ON b.producto_id = p.producto_id AND b.atributo = 'tdp_watts'
    WHERE categoria_id = 8 AND a.number >= 8
    ORDER BY precio DESC, p.producto_id
    LIMIT 5
)
SELECT * FROM gpus
UNION ALL BY NAME
SELECT 'machines' AS search_name, p.producto_id, nombre, precio, a.valor AS ram_gb, b.valor AS cpu,
    c.valor AS storage_gb
FROM productos p
JOIN attributes a ON a.producto_id = p.producto_id AND a.atributo = 'ram_gb'
JOIN attributes b ON b.producto_id = p.producto_id AND b.atributo = 'cpu'
JOIN attributes c ON c.producto_id = p.producto_id AND c.atributo = 'storage_gb'
WHERE precio < 1000 AND a.number >= 16
