-- The five superior bodies with the highest total net cost.
WITH bodies AS (
    SELECT min(nome_orgao_superior) AS orgao, sum(valor_total)::DECIMAL(22, 2) AS custo_total, count(*) AS qtd_viagens
    FROM silver_trips
    GROUP BY lower(strip_accents(nome_orgao_superior))
)
SELECT (row_number() OVER (ORDER BY custo_total DESC, orgao))::INTEGER AS ranking, *,
       'R$ ' || translate(format('{:,.2f}', custo_total), ',.', '.,') AS custo_total_formatado,
       custo_total / 1e6 AS custo_total_mi
FROM bodies
QUALIFY ranking <= 5
