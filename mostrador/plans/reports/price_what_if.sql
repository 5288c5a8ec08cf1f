-- The means are rounded in whole numbers, since dividing decimals would give a floating-point number.
WITH sums AS (
    SELECT count(*) AS n, (sum(precio) * 100)::HUGEINT AS old, (sum(round(precio * 0.01, 2)) * 10000)::HUGEINT AS trial,
        count(*) FILTER (round(precio * 0.01, 2) <= 0) AS rule_breaks
    FROM productos
    WHERE activo
)
SELECT n AS product_count,
    sign(old) * ((2 * abs(old) + n) // nullif(2 * n, 0))::BIGINT * 0.01 AS avg_before,
    sign(trial) * ((2 * abs(trial) + n) // nullif(2 * n, 0))::BIGINT * 0.0001 AS avg_trial,
    rule_breaks
FROM sums
