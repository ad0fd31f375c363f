WITH counted AS (
    SELECT table_name, column_name, value, number, count(*) AS n,
           CASE WHEN column_name = 'date' THEN left(value, 19)
                WHEN column_name NOT IN ('card_number', 'cvv', 'address', 'latitude', 'longitude', 'zip')
                THEN value END AS shown
    FROM raw_cells GROUP BY table_name, column_name, value, number
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       first(shown ORDER BY number, value) FILTER (value IS NOT NULL) AS min_value,
       last(shown ORDER BY number, value) FILTER (value IS NOT NULL) AS max_value,
       first(shown ORDER BY n DESC, number, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted GROUP BY ALL
