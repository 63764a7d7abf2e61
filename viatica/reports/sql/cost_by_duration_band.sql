-- Trips, cost and exact percentiles of the positive costs per band of duration.
WITH bands AS (
    SELECT CASE WHEN duracao_dias IS NULL THEN 'unknown'
                WHEN duracao_dias < 0 THEN 'negative'
                WHEN duracao_dias = 0 THEN '0'
                WHEN duracao_dias <= 3 THEN '1-3'
                WHEN duracao_dias <= 7 THEN '4-7'
                WHEN duracao_dias <= 30 THEN '8-30'
                WHEN duracao_dias <= 180 THEN '31-180'
                ELSE '181+' END AS band,
           count(*) AS qtd_viagens,
           sum(valor_total)::DECIMAL(22, 2) AS custo_total,
           count(*) FILTER (valor_total > 0) AS costed_trips,
           list(valor_total ORDER BY valor_total) FILTER (valor_total > 0) AS costs
    FROM silver_trips
    GROUP BY band
)
SELECT * EXCLUDE (costs), costs[(costed_trips + 1) // 2] AS median_cost, costs[(9 * costed_trips + 9) // 10] AS p90_cost
FROM bands
