-- Every distinct money text with its status and value.
WITH cells AS (
    SELECT 'raw_viagem' AS table_name, 'valor_diarias' AS column_name, valor_diarias AS raw_text FROM raw_viagem
    UNION ALL SELECT 'raw_viagem', 'valor_passagens', valor_passagens FROM raw_viagem
    UNION ALL SELECT 'raw_viagem', 'valor_devolucao', valor_devolucao FROM raw_viagem
    UNION ALL SELECT 'raw_viagem', 'valor_outros_gastos', valor_outros_gastos FROM raw_viagem
    UNION ALL SELECT 'raw_pagamento', 'valor', valor FROM raw_pagamento
    UNION ALL SELECT 'raw_passagem', 'valor_passagem', valor_passagem FROM raw_passagem
    UNION ALL SELECT 'raw_passagem', 'taxa_servico', taxa_servico FROM raw_passagem
    UNION ALL SELECT 'raw_trecho', 'numero_diarias', numero_diarias FROM raw_trecho
)
SELECT table_name, column_name, raw_text, count(*) AS occurrences, coalesce(status, 'blank') AS status, parsed
FROM cells LEFT JOIN money_texts USING (raw_text)
GROUP BY ALL
