WITH attributes AS (
    SELECT *, CASE WHEN regexp_full_match(valor, ' *[+-]?[0-9]+ *') THEN try_cast(valor AS INTEGER) END AS number
    FROM producto_atributos
    WHERE atributo IN (
        'ram_gb', 'cpu', 'storage_gb', 'screen_inch', 'os', 'battery_hours', 'resolution', 'panel_type',
        'refresh_hz', 'ports', 'dpi', 'wireless', 'sensor_type', 'buttons'
    )
)
SELECT producto_id,
    max(number) FILTER (atributo = 'ram_gb') AS ram_gb,
    max(valor) FILTER (atributo = 'cpu') AS cpu,
    max(number) FILTER (atributo = 'storage_gb') AS storage_gb,
    max(try_cast(valor AS DECIMAL(4,1))) FILTER (atributo = 'screen_inch') AS screen_inch,
    max(valor) FILTER (atributo = 'os') AS os,
    max(number) FILTER (atributo = 'battery_hours') AS battery_hours,
    max(valor) FILTER (atributo = 'resolution') AS resolution,
    max(valor) FILTER (atributo = 'panel_type') AS panel_type,
    max(number) FILTER (atributo = 'refresh_hz') AS refresh_hz,
    max(valor) FILTER (atributo = 'ports') AS ports,
    max(number) FILTER (atributo = 'dpi') AS dpi,
    max(try_cast(valor AS BOOLEAN)) FILTER (atributo = 'wireless') AS wireless,
    max(valor) FILTER (atributo = 'sensor_type') AS sensor_type,
    max(number) FILTER (atributo = 'buttons') AS buttons
FROM attributes
GROUP BY producto_id
