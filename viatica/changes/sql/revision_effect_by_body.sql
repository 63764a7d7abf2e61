-- Each body's trips and cost before and after the revisions.
WITH states AS (
    SELECT cod_orgao_superior, valor_total, false AS revised FROM silver_trips
    UNION ALL
    SELECT cod_orgao_superior, valor_total, true FROM trip_revisions_upsert
)
SELECT cod_orgao_superior,
       count(*) FILTER (NOT revised) AS trips_before,
       count(*) FILTER (revised) AS trips_after,
       sum(if(revised, 0, valor_total))::DECIMAL(22, 2) AS cost_before,
       sum(if(revised, valor_total, 0))::DECIMAL(22, 2) AS cost_after,
       sum(if(revised, valor_total, -valor_total))::DECIMAL(22, 2) AS cost_change
FROM states
GROUP BY cod_orgao_superior
