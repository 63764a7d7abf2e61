-- Every raw row that silver does not load, with the first reason that applies.
WITH screened AS (
    SELECT 'raw_viagem' AS table_name, id_viagem, fault, 0 AS number, to_json(t)::VARCHAR AS version
    FROM screened_trips AS t WHERE id_revisao IS NULL
    UNION ALL SELECT 'raw_pagamento', id_viagem, fault, NULL, NULL FROM screened_payments WHERE id_lancamento IS NULL
    UNION ALL SELECT 'raw_passagem', id_viagem, fault, NULL, NULL FROM screened_tickets
    UNION ALL SELECT 'raw_trecho', id_viagem, fault, sequencia_trecho, to_json(l)::VARCHAR FROM screened_legs AS l
), keyed AS (
    SELECT table_name, id_viagem, count(DISTINCT version) OVER same_key AS versions, row_number() OVER same_key AS copy
    FROM screened
    WHERE fault IS NULL AND number IS NOT NULL
    WINDOW same_key AS (PARTITION BY table_name, id_viagem, number)
)
SELECT table_name, id_viagem, fault[1] AS reason, fault[2] AS column_name, fault[3] AS raw_value
FROM screened
WHERE fault IS NOT NULL
UNION ALL
SELECT table_name, id_viagem, if(versions > 1, 'key_conflict', 'repeat'), NULL, NULL
FROM keyed
WHERE versions > 1 OR copy > 1
