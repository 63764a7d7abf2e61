-- What trimming and blank-to-null cleaning change in each raw column.
SELECT table_name, column_name,
       count(cell.column_name) AS row_count,
       count(cell.column_name) - count(text) AS nulls,
       count(*) FILTER (trim(text, ' ') = '') AS blanks,
       count(*) FILTER (trim(text, ' ') NOT IN ('', text)) AS padded,
       count(DISTINCT nullif(trim(text, ' '), '')) AS distinct_values
FROM raw_columns LEFT JOIN raw_cells AS cell USING (table_name, column_name)
GROUP BY table_name, column_name
