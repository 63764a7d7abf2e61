-- Each body's cost per start month, with running total and change on the calendar month before.
WITH months AS (
    SELECT cod_orgao_superior, date_trunc('month', data_inicio)::DATE AS start_month,
           count(*) AS qtd_viagens,
           coalesce(sum(valor_diarias), 0)::DECIMAL(20, 2) AS diarias,
           coalesce(sum(valor_passagens), 0)::DECIMAL(20, 2) AS passagens,
           coalesce(sum(valor_outros_gastos), 0)::DECIMAL(20, 2) AS outros_gastos,
           coalesce(sum(valor_devolucao), 0)::DECIMAL(20, 2) AS devolucao,
           sum(valor_total)::DECIMAL(22, 2) AS custo_total
    FROM silver_trips
    WHERE data_inicio IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       (sum(m.custo_total) OVER (PARTITION BY m.cod_orgao_superior ORDER BY m.start_month))::DECIMAL(22, 2)
           AS running_total,
       (m.custo_total - earlier.custo_total)::DECIMAL(22, 2) AS month_change
FROM months AS m
LEFT JOIN months AS earlier
    ON earlier.cod_orgao_superior IS NOT DISTINCT FROM m.cod_orgao_superior
    AND earlier.start_month + INTERVAL 1 MONTH = m.start_month
