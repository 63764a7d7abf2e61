-- Per-diem spending shared among legs by their days, summed per destination state.
WITH shares AS (
    SELECT t.id_viagem, destino_uf AS uf, numero_diarias,
           valor_diarias * coalesce(numero_diarias::DOUBLE / sum(numero_diarias) OVER (PARTITION BY t.id_viagem), 1)
               AS amount
    FROM silver_trips AS t LEFT JOIN silver_legs AS l ON l.id_viagem = t.id_viagem AND numero_diarias > 0
    WHERE valor_diarias > 0
)
SELECT uf,
       count(DISTINCT id_viagem) AS qtd_viagens,
       coalesce(sum(numero_diarias), 0)::DECIMAL(20, 2) AS per_diem_days,
       sum(amount) AS allocated
FROM shares
GROUP BY uf
