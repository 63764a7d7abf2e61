-- The legs between each pair of states, with the leading mode.
WITH main_modes AS (
    SELECT origem_uf, destino_uf, meio_transporte AS main_mode
    FROM silver_legs
    WHERE meio_transporte IS NOT NULL
    GROUP BY origem_uf, destino_uf, meio_transporte
    QUALIFY row_number() OVER (PARTITION BY origem_uf, destino_uf ORDER BY count(*) DESC, meio_transporte) = 1
)
SELECT origem_uf, destino_uf,
       count(*) AS qtd_trechos,
       count(DISTINCT id_viagem) AS qtd_viagens,
       count(*) / sum(count(*)) OVER (PARTITION BY origem_uf) AS origin_share,
       main_mode
FROM silver_legs LEFT JOIN main_modes USING (origem_uf, destino_uf)
WHERE origem_uf IS NOT NULL AND destino_uf IS NOT NULL
GROUP BY origem_uf, destino_uf, main_mode
