-- The small fields' values with their codes and lookup slots.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
cells AS (
    SELECT is_train,
        unnest([30, 5, 10, 50, 50, 50]) AS table_size,
        unnest(['city', 'gender', 'registered_via', 'source_system_tab', 'source_screen_name', 'source_type'])
            AS field_name,
        coalesce(unnest([
            city::VARCHAR, gender, registered_via::VARCHAR, source_system_tab, source_screen_name, source_type
        ]), 'unknown') AS field_value
    FROM plays LEFT JOIN members USING (msno)
)
SELECT field_name, field_value,
    (row_number() OVER (PARTITION BY field_name ORDER BY field_value) - 1)::INTEGER AS code,
    least(code, table_size - 1) AS slot,
    count(*) AS n_plays
FROM cells GROUP BY field_name, field_value, table_size
