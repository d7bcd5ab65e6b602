-- User and song codes, with ids of the later period numbered after the others.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
ids AS (
    SELECT field_name, field_value, max(is_train) = 0 AS is_new
    FROM (SELECT is_train, unnest(['msno', 'song_id']) AS field_name, unnest([msno, song_id]) AS field_value FROM plays)
    GROUP BY field_name, field_value
)
SELECT field_name, field_value, row_number() OVER (PARTITION BY field_name ORDER BY is_new, field_value) - 1
    AS code, is_new
FROM ids
