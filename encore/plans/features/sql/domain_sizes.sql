-- How many values each field has, and how many of them training sees.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
cells AS (
    SELECT is_train,
        unnest([
            'msno', 'song_id', 'source_system_tab', 'source_screen_name', 'source_type',
            'city', 'gender', 'registered_via'
        ]) AS field_name,
        coalesce(unnest([
            msno, song_id, source_system_tab, source_screen_name, source_type,
            city::VARCHAR, gender, registered_via::VARCHAR
        ]), 'unknown') AS field_value
    FROM plays LEFT JOIN members USING (msno)
)
SELECT field_name,
    count(DISTINCT field_value) AS n_values,
    count(DISTINCT field_value) FILTER (is_train = 1) AS n_train_values,
    n_values - n_train_values AS n_test_only
FROM cells GROUP BY field_name
