-- One row per non-blank piece of a trip's destinations.
WITH pieces AS (
    SELECT id_viagem,
           trim(unnest(string_split(destinos, ',')), ' ') AS destino,
           generate_subscripts(string_split(destinos, ','), 1) AS place
    FROM silver_trips
)
SELECT id_viagem, (row_number() OVER (PARTITION BY id_viagem ORDER BY place))::INTEGER AS ordinal, destino
FROM pieces
WHERE destino <> ''
