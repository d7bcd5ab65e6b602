-- The parts of each played song's recording code, and how common they are.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
played AS (SELECT song_id, count(*) AS n FROM plays GROUP BY song_id),
parts AS (
    SELECT song_id, n, (isrc IS NULL)::INTEGER AS isrc_missing, coalesce(isrc, '000000000000') AS code,
        code[1:2] AS country, code[3:5] AS registrant,
        CASE WHEN NOT regexp_full_match(code[6:7], '[0-9]{2}') THEN 2017
             WHEN code[6:7] < '18' THEN 2000 + code[6:7]::INTEGER
             ELSE 1900 + code[6:7]::INTEGER
        END AS yy
    FROM played LEFT JOIN (SELECT song_id, min(isrc) AS isrc FROM song_extra_info GROUP BY song_id) USING (song_id)
)
SELECT song_id,
    (dense_rank() OVER (ORDER BY country) - 1)::INTEGER AS cc,
    (dense_rank() OVER (ORDER BY registrant) - 1)::INTEGER AS xxx,
    yy, isrc_missing,
    ln(1 + count(*) OVER (PARTITION BY country)) AS cc_song_cnt,
    ln(1 + count(*) OVER (PARTITION BY registrant)) AS xxx_song_cnt,
    ln(1 + count(*) OVER (PARTITION BY yy)) AS yy_song_cnt,
    ln(1 + sum(n) OVER (PARTITION BY country)) AS cc_rec_cnt,
    ln(1 + sum(n) OVER (PARTITION BY registrant)) AS xxx_rec_cnt,
    ln(1 + sum(n) OVER (PARTITION BY yy)) AS yy_rec_cnt
FROM parts
