-- Each body's stated cost beside its payments.
WITH bodies AS (
    SELECT min(nome_orgao_superior) AS orgao,
           count(*) AS qtd_viagens,
           sum(valor_total)::DECIMAL(22, 2) AS custo_total,
           sum(qtd_pagamentos)::BIGINT AS qtd_pagamentos,
           sum(total_pago)::DECIMAL(20, 2) AS total_pago
    FROM trip_fact_table
    GROUP BY lower(strip_accents(nome_orgao_superior))
)
SELECT *,
       (total_pago - custo_total)::DECIMAL(22, 2) AS difference,
       total_pago::DOUBLE / nullif(custo_total, 0) AS paid_ratio
FROM bodies
