-- Each body's late payments, with exact percentiles of the days from the trip's end to the posting.
WITH delays AS (
    SELECT cod_orgao_superior, valor, (lancado_em::DATE - data_fim)::INTEGER AS days
    FROM late_payments_append JOIN silver_trips USING (id_viagem)
), bodies AS (
    SELECT cod_orgao_superior,
           count(*) AS late_payments,
           coalesce(sum(valor), 0)::DECIMAL(20, 2) AS total_pago,
           list(days ORDER BY days) FILTER (days IS NOT NULL) AS sorted
    FROM delays
    GROUP BY cod_orgao_superior
)
SELECT * EXCLUDE (sorted),
       sorted[(len(sorted) + 1) // 2] AS median_days,
       sorted[(9 * len(sorted) + 9) // 10] AS p90_days,
       sorted[-1] AS max_days
FROM bodies
