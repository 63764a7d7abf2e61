-- What each non-blank date text of any input converts to.
WITH texts AS (
    SELECT unnest([data_inicio, data_fim]) AS raw_text FROM trip_rows
    UNION SELECT data_emissao FROM raw_passagem
    UNION SELECT unnest([origem_data, destino_data]) FROM raw_trecho
), parts AS (
    SELECT raw_text, unnest(regexp_extract(raw_text, '^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *$', ['d', 'm', 'y']))
    FROM texts
    WHERE trim(raw_text, ' ') <> ''
)
SELECT raw_text,
       if(y > '0000', try_cast(y || '-' || m || '-' || d AS DATE), NULL) AS parsed,
       CASE WHEN y = '' THEN 'malformed' WHEN parsed IS NULL THEN 'impossible' ELSE 'ok' END AS status
FROM parts
