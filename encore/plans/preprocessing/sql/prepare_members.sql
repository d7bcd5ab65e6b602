-- Members who played, with coded categories and dates in epoch seconds.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
dated AS (
    SELECT *,
        CASE WHEN registration_init_time BETWEEN 10000000 AND 99999999
            THEN try_strptime(registration_init_time::VARCHAR, '%Y%m%d')::DATE END AS registered,
        CASE WHEN expiration_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(expiration_date::VARCHAR, '%Y%m%d')::DATE END AS expires
    FROM members
),
codes AS (SELECT msno, row_number() OVER (ORDER BY msno) - 1 AS msno_code FROM (SELECT DISTINCT msno FROM plays))
SELECT msno, msno_code,
    (dense_rank() OVER (ORDER BY coalesce(city::VARCHAR, 'Unknown')) - 1)::INTEGER AS city,
    bd,
    (dense_rank() OVER (ORDER BY coalesce(gender::VARCHAR, 'Unknown')) - 1)::INTEGER AS gender,
    (dense_rank() OVER (ORDER BY coalesce(registered_via::VARCHAR, 'Unknown')) - 1)::INTEGER AS registered_via,
    epoch(registered)::BIGINT AS registration_init_time,
    epoch(expires)::BIGINT AS expiration_date
FROM dated JOIN codes USING (msno)
