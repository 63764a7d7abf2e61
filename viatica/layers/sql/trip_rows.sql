-- The raw trips and the distinct revisions, which are converted alike. Raw trips have no id_revisao.
SELECT * FROM raw_viagem
UNION ALL BY NAME
SELECT DISTINCT * FROM revisoes_viagem
