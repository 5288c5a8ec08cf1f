WITH steps (step, table_name, column_name, violations, row_count, filled) AS (
    SELECT 1, 'productos', 'descuento', 0, count(*), count(*) FROM productos
    UNION ALL
    SELECT 2, 'pedidos', 'notas', 0, count(*), 0 FROM pedidos
    UNION ALL
    SELECT 3, 'clientes', 'telefono', count(*) FILTER (length(telefono) > 30), count(*), count(telefono) FROM clientes
    UNION ALL
    SELECT 4, 'productos', 'nombre', count(*) FILTER (n > 1), count(*), count(nombre)
    FROM (SELECT nombre, count(*) OVER (PARTITION BY nombre) AS n FROM productos)
    UNION ALL
    SELECT 5, 'productos', 'ram_gb', 0, count(*), count(ram_gb) FROM productos
    UNION ALL
    SELECT 6, 'cupones', 'cupon_id', 0, 0, 0
    UNION ALL
    SELECT 7, 'productos', 'descuento', 0, count(*), 0 FROM productos
)
SELECT step, table_name, column_name,
    CASE WHEN violations > 0 THEN 'refused' WHEN step = 5 THEN 'skipped' ELSE 'applied' END AS outcome,
    violations, row_count, filled
FROM steps
