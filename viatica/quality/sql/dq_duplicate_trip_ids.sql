-- The trip ids on several raw rows, and the columns in which those rows differ.
WITH repeated AS (
    SELECT id_viagem, count(*) AS row_count, count(DISTINCT to_json(t)::VARCHAR) AS versions
    FROM raw_viagem AS t
    WHERE trim(id_viagem, ' ') <> ''
    GROUP BY id_viagem
    HAVING count(*) > 1
), differing AS (
    SELECT id_viagem, column_name,
           list_position((SELECT list(column_name) FROM (DESCRIBE raw_viagem)), column_name) AS place
    FROM raw_viagem UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id_viagem))))
    GROUP BY id_viagem, column_name
    HAVING count(DISTINCT [text]) > 1
)
SELECT id_viagem, row_count, versions, coalesce(string_agg(column_name, ',' ORDER BY place), '') AS differing_columns
FROM repeated LEFT JOIN differing USING (id_viagem)
GROUP BY id_viagem, row_count, versions
