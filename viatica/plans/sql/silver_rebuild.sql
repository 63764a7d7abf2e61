-- What became of the rows of each raw table.
WITH sizes (entity, rows_read, rows_loaded) AS (
    VALUES ('viagem', (SELECT count(*) FROM raw_viagem), (SELECT count(*) FROM silver_trips)),
           ('pagamento', (SELECT count(*) FROM raw_pagamento), (SELECT count(*) FROM silver_payments)),
           ('passagem', (SELECT count(*) FROM raw_passagem), (SELECT count(*) FROM silver_tickets)),
           ('trecho', (SELECT count(*) FROM raw_trecho), (SELECT count(*) FROM silver_legs))
)
SELECT 'silver_' || entity AS table_name,
       rows_read,
       count(*) FILTER (reason IN ('missing_required', 'orphan')) AS rows_dropped,
       count(*) FILTER (reason IN ('bad_value', 'too_long', 'negative', 'key_conflict')) AS rows_rejected,
       count(*) FILTER (reason = 'repeat') AS rows_repeated,
       rows_loaded
FROM sizes LEFT JOIN silver_quarantine AS q ON q.table_name = 'raw_' || entity
GROUP BY entity, rows_read, rows_loaded
