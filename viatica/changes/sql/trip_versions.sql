-- The silver trips and the usable revisions, numbered per trip in order of publication.
WITH versions AS (
    SELECT *, false AS withdrawn FROM silver_trips
    UNION ALL BY NAME
    SELECT * EXCLUDE (operacao, fault), operacao = 'D' AS withdrawn
    FROM screened_trips
    WHERE id_revisao IS NOT NULL AND if(operacao = 'D', trim(id_viagem, ' ') <> '', fault IS NULL)
)
SELECT *,
       (row_number() OVER (PARTITION BY id_viagem ORDER BY publicado_em NULLS FIRST, id_revisao))::INTEGER
           AS version_no,
       version_no = count(*) OVER (PARTITION BY id_viagem) AS is_last
FROM versions
