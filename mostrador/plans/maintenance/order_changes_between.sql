WITH last_requests AS (
    SELECT pedido_id, tipo = 'borrar_pedido' AS gone,
           if(tipo = 'editar_pedido', estado, NULL) AS estado_nuevo,
           if(tipo = 'editar_pedido', importe, NULL) AS total_nuevo
    FROM solicitudes
    WHERE tipo IN ('editar_pedido', 'borrar_pedido') AND pedido_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY emitida_en DESC, solicitud_id DESC) = 1
)
SELECT last_requests.pedido_id,
       CASE WHEN gone THEN 'delete' WHEN pedidos.pedido_id IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       estado AS estado_anterior, estado_nuevo, total AS total_anterior, total_nuevo,
       coalesce(estado != estado_nuevo OR total != total_nuevo, false) AS audited,
       coalesce(estado = 'cancelado' AND estado_nuevo != estado, false) AS reactivated
FROM last_requests LEFT JOIN pedidos ON pedidos.pedido_id = last_requests.pedido_id
WHERE CASE WHEN pedidos.pedido_id IS NULL THEN NOT gone
           ELSE gone OR estado IS DISTINCT FROM estado_nuevo OR total IS DISTINCT FROM total_nuevo END
