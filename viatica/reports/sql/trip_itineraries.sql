-- Each trip's numbered legs in order, each compared with the one before.
WITH legs AS (
    SELECT *,
           if(origem_cidade IS NULL, NULL, to_json([origem_uf, origem_cidade])::VARCHAR) AS origin,
           if(destino_cidade IS NULL, NULL, to_json([destino_uf, destino_cidade])::VARCHAR) AS destination,
           origin <> lag(destination) OVER in_order AS jump,
           origem_data < lag(destino_data) OVER in_order AS reversal
    FROM silver_legs
    WHERE sequencia_trecho IS NOT NULL
    WINDOW in_order AS (PARTITION BY id_viagem ORDER BY sequencia_trecho)
)
SELECT id_viagem,
       count(*) AS leg_count,
       first(origem_cidade ORDER BY sequencia_trecho) AS first_city,
       last(destino_cidade ORDER BY sequencia_trecho) AS last_city,
       max(sequencia_trecho)::BIGINT - min(sequencia_trecho) + 1 - count(*) AS missing_legs,
       count(*) FILTER (jump) AS jumps,
       count(*) FILTER (reversal) AS date_reversals,
       first(origin ORDER BY sequencia_trecho) = last(destination ORDER BY sequencia_trecho) AS round_trip
FROM legs
GROUP BY id_viagem
