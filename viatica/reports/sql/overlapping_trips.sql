-- Each trip with the number of its traveller's other trips that it overlaps.
SELECT t.id_viagem, nome_viajante, t.data_inicio, t.data_fim, count(*) AS overlap_count
FROM silver_trips AS t JOIN silver_trips AS other USING (nome_viajante)
WHERE t.duracao_dias >= 0 AND other.duracao_dias >= 0 AND t.id_viagem <> other.id_viagem
  AND t.data_inicio < other.data_fim AND other.data_inicio < t.data_fim
GROUP BY ALL
