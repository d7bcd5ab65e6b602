-- Played songs with a flag for a missing length, and missing numbers filled by their column's mean.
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
),
described AS (
    SELECT song_id, if(isnan(song_length), NULL, song_length) AS length,
        len(string_split(coalesce(genre_ids, ''), '|'))::INTEGER AS genre_id_cnt,
        (len(regexp_extract_all(coalesce(artist_name, ''), 'and|,| feat|&')) + 1)::INTEGER AS artist_cnt,
        (len(regexp_extract_all(coalesce(composer, ''), '[|/\\;]')) + 1)::INTEGER AS composer_cnt,
        (len(regexp_extract_all(coalesce(lyricist, ''), '[|/\\;]')) + 1)::INTEGER AS lyricist_cnt,
        contains(coalesce(artist_name, ''), ' feat')::INTEGER AS is_featured
    FROM songs
),
played AS (SELECT song_id, stddev_samp("timestamp" - 1471190400) AS song_timestamp_std FROM log GROUP BY song_id)
SELECT song_id,
    (length IS NULL)::INTEGER AS song_id_missing,
    ln(1 + greatest(coalesce(length, 0), 0)) AS song_length,
    coalesce(genre_id_cnt, avg(genre_id_cnt) OVER (), 0) AS genre_id_cnt,
    coalesce(artist_cnt, avg(artist_cnt) OVER (), 0) AS artist_cnt,
    coalesce(is_featured, avg(is_featured) OVER (), 0) AS is_featured,
    coalesce(composer_cnt, avg(composer_cnt) OVER (), 0) AS composer_cnt,
    coalesce(lyricist_cnt, avg(lyricist_cnt) OVER (), 0) AS lyricist_cnt,
    coalesce(song_timestamp_std, avg(song_timestamp_std) OVER (), 0) AS song_timestamp_std
FROM played LEFT JOIN described USING (song_id)
