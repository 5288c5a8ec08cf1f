WITH edits AS (
    SELECT *
    FROM solicitudes
    WHERE tipo = 'editar_pedido' AND importe >= 0
        AND (estado IS NULL OR estado IN ('pendiente', 'procesando', 'enviado', 'entregado', 'cancelado'))
    QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY emitida_en DESC, solicitud_id DESC) = 1
)
SELECT pedido_id, solicitud_id, p.estado AS estado_anterior, e.estado AS estado_nuevo, total AS total_anterior,
    importe AS total_nuevo, coalesce(p.estado = 'cancelado' AND e.estado <> 'cancelado', false) AS blocked
FROM edits e
JOIN pedidos p USING (pedido_id)
WHERE total <> importe OR p.estado <> e.estado
