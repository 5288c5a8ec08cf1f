WITH printed AS (
    SELECT pedido_id, count(*) AS line_count,
        string_agg(
            format(
                '{}: {} × ${:,.2f} = ${:,.2f}',
                coalesce(nombre, 'producto_id=' || producto_id), cantidad, precio_unitario, subtotal
            ),
            chr(10) ORDER BY item_id
        ) AS body
    FROM items_pedido
    LEFT JOIN catalogo ON _id = producto_id
    GROUP BY pedido_id
    HAVING line_count BETWEEN 2 AND 4
)
SELECT pedido_id, line_count,
    concat_ws(
        chr(10),
        format('ORDER #{} — {}', pedido_id, nombre),
        format('Status: {} | Date: {}', estado, coalesce(strftime(fecha_pedido, '%Y-%m-%d'), 'None')),
        body,
        format('Order total: ${:,.2f}', total)
    ) AS receipt
FROM pedidos
JOIN clientes USING (cliente_id)
JOIN printed USING (pedido_id)
WHERE estado IN ('enviado', 'entregado')
