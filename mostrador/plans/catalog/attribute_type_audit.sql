SELECT producto_id, atributo, valor,
    CASE
        WHEN NOT regexp_full_match(valor, ' *[+-]?[0-9]+ *') THEN 'not_integer'
        WHEN try_cast(valor AS INTEGER) IS NULL THEN 'out_of_range'
    END AS reason
FROM producto_atributos
WHERE atributo IN ('ram_gb', 'storage_gb', 'capacity_gb', 'vram_gb', 'tdp_watts', 'refresh_hz', 'dpi')
    AND reason IS NOT NULL
