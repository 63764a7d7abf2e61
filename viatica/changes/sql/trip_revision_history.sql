-- Every version of each trip with its period of validity and change in cost.
WITH versions AS (SELECT *, if(withdrawn, NULL, valor_total) AS cost FROM trip_versions)
SELECT id_viagem, version_no, id_revisao,
       publicado_em AS valid_from,
       lead(publicado_em) OVER in_order AS valid_to,
       withdrawn,
       if(withdrawn, NULL, nome_orgao_superior) AS nome_orgao_superior,
       cost AS valor_total,
       (coalesce(cost, 0) - coalesce(lag(cost) OVER in_order, 0))::DECIMAL(12, 2) AS cost_change
FROM versions
WINDOW in_order AS (PARTITION BY id_viagem ORDER BY version_no)
