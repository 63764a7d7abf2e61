-- The faultless trips whose id has exactly one version.
WITH versions AS (
    SELECT DISTINCT * EXCLUDE (id_revisao, publicado_em, operacao, fault)
    FROM screened_trips
    WHERE id_revisao IS NULL AND fault IS NULL
)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY id_viagem) = 1
