-- Each member's share of plays for every source value.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
contexts AS (
    SELECT msno,
        unnest(['source_system_tab', 'source_screen_name', 'source_type']) AS context_column,
        coalesce(unnest([source_system_tab, source_screen_name, source_type]), 'nan') AS context_value
    FROM plays
),
shares AS (
    SELECT msno, context_column, context_value, count(*) AS n_plays,
        count(*) / sum(count(*)) OVER (PARTITION BY msno, context_column) AS share
    FROM contexts GROUP BY msno, context_column, context_value
)
SELECT msno, context_column, context_value, coalesce(share, 0) AS share
FROM (SELECT DISTINCT msno, context_column FROM shares SEMI JOIN members USING (msno))
JOIN (SELECT DISTINCT context_column, context_value FROM shares) USING (context_column)
LEFT JOIN shares USING (msno, context_column, context_value)
