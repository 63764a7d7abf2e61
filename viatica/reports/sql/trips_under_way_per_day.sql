-- Each trip spread over all its days, summed per body and day.
WITH days AS (
    SELECT *, data_inicio + unnest(range(duracao_dias + 1))::INTEGER AS travel_day
    FROM silver_trips
    WHERE duracao_dias >= 0
)
SELECT cod_orgao_superior, travel_day,
       count(*) AS qtd_viagens,
       count(*) FILTER (travel_day = data_inicio) AS departures,
       sum(greatest(valor_total, 0)::DOUBLE / (duracao_dias + 1)) AS accrued_cost
FROM days
GROUP BY cod_orgao_superior, travel_day
