WITH categories AS (
    SELECT categoria_id AS id, CASE
        WHEN length(nombre) > 100 THEN 'too_long'
        WHEN row_number() OVER (PARTITION BY nombre ORDER BY categoria_id) > 1 THEN 'duplicate'
    END AS reason
    FROM categorias
), customers AS (
    SELECT cliente_id AS id, CASE
        WHEN overlong THEN 'too_long'
        WHEN row_number() OVER (PARTITION BY lower(email), overlong ORDER BY cliente_id) > 1 THEN 'duplicate'
    END AS reason
    FROM (
        SELECT *, (length(nombre) > 100 OR length(email) > 100 OR length(telefono) > 20) IS TRUE AS overlong
        FROM clientes
    )
), addresses AS (
    SELECT direccion_id AS id, CASE
        WHEN length(ciudad) > 50 OR length(codigo_postal) > 10 THEN 'too_long'
        WHEN c.id IS NULL THEN 'unknown_parent'
        WHEN c.reason IS NOT NULL THEN 'rejected_parent'
    END AS reason
    FROM direcciones
    LEFT JOIN customers c ON c.id = cliente_id
), products AS (
    SELECT producto_id AS id, CASE
        WHEN length(nombre) > 200 THEN 'too_long'
        WHEN precio <= 0 OR stock < 0 THEN 'bad_value'
        WHEN categoria_id IS NOT NULL AND c.id IS NULL THEN 'unknown_parent'
        WHEN c.reason IS NOT NULL THEN 'rejected_parent'
    END AS reason
    FROM productos
    LEFT JOIN categories c ON c.id = categoria_id
), orders AS (
    SELECT pedido_id AS id, CASE
        WHEN length(estado) > 20 THEN 'too_long'
        WHEN total < 0 OR estado NOT IN ('pendiente', 'procesando', 'enviado', 'entregado', 'cancelado')
            THEN 'bad_value'
        WHEN c.id IS NULL OR (direccion_entrega_id IS NOT NULL AND a.id IS NULL) THEN 'unknown_parent'
        WHEN coalesce(c.reason, a.reason) IS NOT NULL THEN 'rejected_parent'
    END AS reason
    FROM pedidos
    LEFT JOIN customers c ON c.id = cliente_id
    LEFT JOIN addresses a ON a.id = direccion_entrega_id
), lines AS (
    SELECT item_id AS id, CASE
        WHEN cantidad <= 0 OR precio_unitario < 0 OR subtotal != cantidad * precio_unitario::DECIMAL(20, 2)
            THEN 'bad_value'
        WHEN o.id IS NULL OR p.id IS NULL THEN 'unknown_parent'
        WHEN coalesce(o.reason, p.reason) IS NOT NULL THEN 'rejected_parent'
    END AS reason
    FROM items_pedido
    LEFT JOIN orders o ON o.id = pedido_id
    LEFT JOIN products p ON p.id = producto_id
)
FROM (
    SELECT 'categorias', * FROM categories
    UNION ALL SELECT 'clientes', * FROM customers
    UNION ALL SELECT 'direcciones', * FROM addresses
    UNION ALL SELECT 'productos', * FROM products
    UNION ALL SELECT 'pedidos', * FROM orders
    UNION ALL SELECT 'items_pedido', * FROM lines
) AS verdicts (table_name, row_id, reason)
WHERE reason IS NOT NULL
