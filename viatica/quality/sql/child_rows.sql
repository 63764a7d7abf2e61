-- The table, trip id and converted main amount of every raw payment, ticket and leg.
WITH children AS (
    SELECT 'raw_pagamento' AS table_name, id_viagem, valor AS raw_text FROM raw_pagamento
    UNION ALL SELECT 'raw_passagem', id_viagem, valor_passagem FROM raw_passagem
    UNION ALL SELECT 'raw_trecho', id_viagem, numero_diarias FROM raw_trecho
)
SELECT table_name, id_viagem, parsed AS amount FROM children LEFT JOIN money_texts USING (raw_text)
