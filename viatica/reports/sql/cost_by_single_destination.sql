-- Single destinations of 30 trips or more, ranked by mean trip cost in integer arithmetic.
WITH visits AS (
    SELECT id_viagem, lower(strip_accents(destino)) AS place, min(destino) AS destino
    FROM trip_destinations
    GROUP BY ALL
), totals AS (
    SELECT min(destino) AS destino, (sum(valor_total) * 1000000)::HUGEINT AS micros, count(*) AS n
    FROM visits JOIN silver_trips USING (id_viagem)
    GROUP BY place
), means AS (
    SELECT destino,
           n AS qtd_viagens,
           ((2 * micros + sign(micros) * n) // (2 * n) * 0.000001)::DECIMAL(16, 6) AS custo_medio
    FROM totals
    WHERE n >= 30
)
SELECT (row_number() OVER (ORDER BY custo_medio DESC, destino))::INTEGER AS ranking, * FROM means
