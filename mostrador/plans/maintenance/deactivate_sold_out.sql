SELECT producto_id, stock, activo AS activo_anterior, activo IS NOT false AS changed
FROM productos
WHERE stock = 0 OR NOT activo
