-- Each revised trip's number of usable revisions and the latest of them.
SELECT id_viagem, count(*) OVER (PARTITION BY id_viagem) AS revisions, id_revisao, publicado_em, withdrawn,
       if(withdrawn, NULL, valor_total) AS valor_total,
       if(withdrawn, NULL, duracao_dias) AS duracao_dias
FROM trip_versions
WHERE id_revisao IS NOT NULL
QUALIFY is_last
