-- Every distinct date text with its status and value.
WITH cells AS (
    SELECT 'raw_viagem' AS table_name, 'data_inicio' AS column_name, data_inicio AS raw_text FROM raw_viagem
    UNION ALL SELECT 'raw_viagem', 'data_fim', data_fim FROM raw_viagem
    UNION ALL SELECT 'raw_passagem', 'data_emissao', data_emissao FROM raw_passagem
    UNION ALL SELECT 'raw_trecho', 'origem_data', origem_data FROM raw_trecho
    UNION ALL SELECT 'raw_trecho', 'destino_data', destino_data FROM raw_trecho
)
SELECT table_name, column_name, raw_text, count(*) AS occurrences, coalesce(status, 'blank') AS status, parsed
FROM cells LEFT JOIN date_texts USING (raw_text)
GROUP BY ALL
