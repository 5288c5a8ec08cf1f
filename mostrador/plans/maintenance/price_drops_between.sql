WITH offers AS (
    SELECT producto_id, list(importe ORDER BY emitida_en, solicitud_id) AS prices
    FROM (SELECT DISTINCT * FROM solicitudes WHERE tipo = 'precio' AND importe > 0)
    GROUP BY producto_id
), followed AS (
    SELECT producto_id, nombre, precio AS precio_anterior,
           list_reduce(prices, lambda price, offer: if(2 * offer >= price, offer, price), precio) AS precio_nuevo
    FROM productos JOIN offers USING (producto_id)
)
SELECT *, 2 * precio_nuevo < precio_anterior AS over_half FROM followed WHERE precio_nuevo < precio_anterior
