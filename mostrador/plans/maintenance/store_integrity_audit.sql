WITH audit (table_name, column_name, rule_name, row_count, violations) AS (
    SELECT 'categorias', 'categoria_id', 'key', count(*), count(*) FILTER (categoria_id IS NULL OR n > 1)
    FROM (SELECT categoria_id, count(*) OVER (PARTITION BY categoria_id) AS n FROM categorias)
    UNION ALL
    SELECT 'clientes', 'cliente_id', 'key', count(*), count(*) FILTER (cliente_id IS NULL OR n > 1)
    FROM (SELECT cliente_id, count(*) OVER (PARTITION BY cliente_id) AS n FROM clientes)
    UNION ALL
    SELECT 'direcciones', 'direccion_id', 'key', count(*), count(*) FILTER (direccion_id IS NULL OR n > 1)
    FROM (SELECT direccion_id, count(*) OVER (PARTITION BY direccion_id) AS n FROM direcciones)
    UNION ALL
    SELECT 'productos', 'producto_id', 'key', count(*), count(*) FILTER (producto_id IS NULL OR n > 1)
    FROM (SELECT producto_id, count(*) OVER (PARTITION BY producto_id) AS n FROM productos)
    UNION ALL
    SELECT 'pedidos', 'pedido_id', 'key', count(*), count(*) FILTER (pedido_id IS NULL OR n > 1)
    FROM (SELECT pedido_id, count(*) OVER (PARTITION BY pedido_id) AS n FROM pedidos)
    UNION ALL
    SELECT 'items_pedido', 'item_id', 'key', count(*), count(*) FILTER (item_id IS NULL OR n > 1)
    FROM (SELECT item_id, count(*) OVER (PARTITION BY item_id) AS n FROM items_pedido)
    UNION ALL
    SELECT 'direcciones', 'cliente_id', 'reference', count(*),
        count(cliente_id) FILTER (cliente_id NOT IN (SELECT cliente_id FROM clientes))
    FROM direcciones
    UNION ALL
    SELECT 'productos', 'categoria_id', 'reference', count(*),
        count(categoria_id) FILTER (categoria_id NOT IN (SELECT categoria_id FROM categorias))
    FROM productos
    UNION ALL
    SELECT 'pedidos', 'cliente_id', 'reference', count(*),
        count(cliente_id) FILTER (cliente_id NOT IN (SELECT cliente_id FROM clientes))
    FROM pedidos
    UNION ALL
    SELECT 'pedidos', 'direccion_entrega_id', 'reference', count(*),
        count(direccion_entrega_id) FILTER (direccion_entrega_id NOT IN (SELECT direccion_id FROM direcciones))
    FROM pedidos
    UNION ALL
    SELECT 'items_pedido', 'pedido_id', 'reference', count(*),
        count(pedido_id) FILTER (pedido_id NOT IN (SELECT pedido_id FROM pedidos))
    FROM items_pedido
    UNION ALL
    SELECT 'items_pedido', 'producto_id', 'reference', count(*),
        count(producto_id) FILTER (producto_id NOT IN (SELECT producto_id FROM productos))
    FROM items_pedido
    UNION ALL
    SELECT 'productos', 'precio', 'check', count(*),
        count(*) FILTER (precio <= 0)
    FROM productos
    UNION ALL
    SELECT 'productos', 'stock', 'check', count(*),
        count(*) FILTER (stock < 0)
    FROM productos
    UNION ALL
    SELECT 'pedidos', 'total', 'check', count(*),
        count(*) FILTER (total < 0)
    FROM pedidos
    UNION ALL
    SELECT 'pedidos', 'estado', 'check', count(*),
        count(*) FILTER (estado NOT IN ('pendiente', 'procesando', 'enviado', 'entregado', 'cancelado'))
    FROM pedidos
    UNION ALL
    SELECT 'items_pedido', 'cantidad', 'check', count(*),
        count(*) FILTER (cantidad <= 0)
    FROM items_pedido
    UNION ALL
    SELECT 'items_pedido', 'precio_unitario', 'check', count(*),
        count(*) FILTER (precio_unitario < 0)
    FROM items_pedido
    UNION ALL
    SELECT 'items_pedido', 'subtotal', 'check', count(*),
        count(*) FILTER (subtotal <> cantidad * precio_unitario::DECIMAL(20, 2))
    FROM items_pedido
)
SELECT * FROM audit
