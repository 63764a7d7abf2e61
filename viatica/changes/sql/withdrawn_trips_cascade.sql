-- How many rows of each silver table belong to a trip whose last version is a withdrawal.
WITH stored AS (
    SELECT 'silver_viagem' AS table_name, id_viagem FROM silver_trips
    UNION ALL SELECT 'silver_pagamento', id_viagem FROM silver_payments
    UNION ALL SELECT 'silver_passagem', id_viagem FROM silver_tickets
    UNION ALL SELECT 'silver_trecho', id_viagem FROM silver_legs
), tables AS (
    SELECT unnest(['silver_viagem', 'silver_pagamento', 'silver_passagem', 'silver_trecho']) AS table_name
), counts AS (
    SELECT table_name,
           count(id_viagem) AS rows_before,
           count(*) FILTER (id_viagem IN (SELECT id_viagem FROM trip_versions WHERE is_last AND withdrawn))
               AS rows_deleted
    FROM tables LEFT JOIN stored USING (table_name)
    GROUP BY table_name
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
