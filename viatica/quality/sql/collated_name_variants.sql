-- Each spelling of the report keys with its group when case and accents are ignored.
WITH cells AS (
    SELECT 'nome_orgao_superior' AS column_name, nome_orgao_superior AS spelling FROM silver_trips
    UNION ALL SELECT 'destinos', destinos FROM silver_trips
    UNION ALL SELECT 'tipo_pagamento', tipo_pagamento FROM silver_payments
    UNION ALL SELECT 'meio_transporte', meio_transporte FROM silver_legs
    UNION ALL SELECT 'destino_uf', destino_uf FROM silver_legs
)
SELECT column_name, spelling,
       count(*) AS occurrences,
       min(spelling) OVER same_name AS group_label,
       count(*) OVER same_name AS group_spellings,
       (sum(count(*)) OVER same_name)::BIGINT AS group_rows
FROM cells
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
WINDOW same_name AS (PARTITION BY column_name, lower(strip_accents(spelling)))
