WITH compared AS (
    SELECT coalesce(d._id, p.producto_id) AS _id,
        CASE WHEN d._id IS NULL THEN 'insert' WHEN p.producto_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
        concat_ws(
            ',',
            CASE WHEN d.nombre IS DISTINCT FROM p.nombre THEN 'nombre' END,
            CASE WHEN d.descripcion IS DISTINCT FROM p.descripcion THEN 'descripcion' END,
            CASE WHEN d.precio IS NULL OR NOT isfinite(d.precio) OR abs(d.precio - p.precio) >= 0.005 THEN 'precio' END,
            CASE WHEN d.stock IS DISTINCT FROM p.stock THEN 'stock' END,
            CASE WHEN d.activo IS DISTINCT FROM p.activo THEN 'activo' END,
            CASE WHEN d.categoria IS DISTINCT FROM coalesce(k.nombre, 'Otros') THEN 'categoria' END
        ) AS fields
    FROM productos p
    LEFT JOIN categorias k USING (categoria_id)
    FULL JOIN catalogo d ON d._id = p.producto_id
)
SELECT _id, change_kind, CASE WHEN change_kind = 'update' THEN fields END AS changed_fields
FROM compared
WHERE change_kind <> 'update' OR fields <> ''
