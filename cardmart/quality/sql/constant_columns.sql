SELECT table_name, column_name,
       CASE count(DISTINCT value) WHEN 0 THEN 'empty' WHEN 1 THEN 'constant' ELSE 'varying' END AS verdict,
       count(value) AS filled_rows
FROM raw_cells GROUP BY table_name, column_name
