-- Songs and plays of each played song's artist, composer, lyricist and first genre.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
played AS (SELECT song_id, count(*) AS n FROM plays GROUP BY song_id),
described AS (
    SELECT song_id, 1 AS listed, if(isnan(song_length), NULL, song_length) AS song_length,
        regexp_replace(regexp_extract(coalesce(artist_name, 'nan'), '^[^|/\\;]*'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS artist,
        regexp_replace(regexp_extract(coalesce(composer, 'nan'), '^[^|/\\;]*'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS composer,
        regexp_replace(regexp_extract(coalesce(lyricist, 'nan'), '^[^|/\\;]*'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS lyricist,
        coalesce(try_cast(string_split(genre_ids, '|')[1] AS BIGINT), 0) AS genre
    FROM songs
)
SELECT song_id,
    ln(1 + greatest(coalesce(song_length, 0), 0)) AS song_length,
    ln(1 + count(listed) OVER (PARTITION BY artist)) AS artist_song_cnt,
    ln(1 + count(listed) OVER (PARTITION BY composer)) AS composer_song_cnt,
    ln(1 + count(listed) OVER (PARTITION BY lyricist)) AS lyricist_song_cnt,
    count(listed) OVER (PARTITION BY genre) AS first_genre_id_song_cnt,
    n AS song_id_rec_cnt,
    ln(1 + coalesce(sum(n * listed) OVER (PARTITION BY artist), 0)) AS artist_rec_cnt,
    ln(1 + coalesce(sum(n * listed) OVER (PARTITION BY composer), 0)) AS composer_rec_cnt,
    ln(1 + coalesce(sum(n * listed) OVER (PARTITION BY lyricist), 0)) AS lyricist_rec_cnt,
    ln(1 + coalesce(sum(n * listed) OVER (PARTITION BY genre), 0)) AS genre_rec_cnt
FROM played LEFT JOIN described USING (song_id)
