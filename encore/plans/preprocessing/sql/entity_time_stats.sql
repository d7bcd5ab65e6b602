-- Mean and spread of the pseudo-times of each member and each song.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
log AS (
    SELECT *,
        CASE WHEN seq <= 7377417 THEN seq / 7377417 * (1484236800 - 1471190400) + 1471190400
             ELSE (seq - 7377417) / (9934207 - 7377417) * (1488211200 - 1484236800) + 1484236800
        END AS "timestamp"
    FROM (SELECT *, row_number() OVER (ORDER BY is_train DESC, row_id) - 1 AS seq FROM plays)
)
SELECT 'member' AS entity, msno AS entity_key, count(*) AS n_plays,
    avg("timestamp") AS timestamp_mean, stddev_samp("timestamp" - 1471190400) AS timestamp_std
FROM log SEMI JOIN members USING (msno) GROUP BY msno
UNION ALL
SELECT 'song', song_id, count(*), avg("timestamp"), stddev_samp("timestamp" - 1471190400) FROM log GROUP BY song_id
