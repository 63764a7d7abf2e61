-- The faultless legs that have no number or the only version of theirs, without their generated key.
WITH valid AS (SELECT * EXCLUDE (fault) FROM screened_legs WHERE fault IS NULL)
SELECT * FROM valid WHERE sequencia_trecho IS NULL
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM valid WHERE sequencia_trecho IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY id_viagem, sequencia_trecho) = 1
