-- What each non-blank money text of any input converts to.
WITH texts AS (
    SELECT unnest([valor_diarias, valor_passagens, valor_devolucao, valor_outros_gastos]) AS raw_text FROM trip_rows
    UNION SELECT valor FROM payment_rows
    UNION SELECT unnest([valor_passagem, taxa_servico]) FROM raw_passagem
    UNION SELECT numero_diarias FROM raw_trecho
), numbers AS (
    SELECT raw_text,
           replace(trim(raw_text, ' '), '.', '') AS digits,
           regexp_full_match(digits, '[+-]?([0-9]+,?[0-9]*|,[0-9]+)') AS well_formed,
           if(well_formed, try_cast(replace(digits, ',', '.') AS DECIMAL(10, 2)), NULL) AS parsed
    FROM texts
    WHERE trim(raw_text, ' ') <> ''
)
SELECT raw_text,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN parsed IS NULL THEN 'overflow' ELSE 'ok' END AS status,
       parsed
FROM numbers
