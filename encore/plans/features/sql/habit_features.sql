-- Every play's coded categories, membership dates and listening habits.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
catalogue AS (
    SELECT * REPLACE (
        if(isnan(song_length), NULL, song_length) AS song_length,
        if(isnan(language), NULL, language) AS language
    )
    FROM songs
),
dated AS (
    SELECT *,
        CASE WHEN registration_init_time BETWEEN 10000000 AND 99999999
            THEN try_strptime(registration_init_time::VARCHAR, '%Y%m%d')::DATE END AS registered,
        CASE WHEN expiration_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(expiration_date::VARCHAR, '%Y%m%d')::DATE END AS expires
    FROM members
),
coded AS (
    SELECT is_train, row_id,
        dense_rank() OVER (ORDER BY coalesce(msno::VARCHAR, 'nan')) - 1 AS msno,
        dense_rank() OVER (ORDER BY coalesce(song_id::VARCHAR, 'nan')) - 1 AS song_id,
        (dense_rank() OVER (ORDER BY coalesce(source_system_tab::VARCHAR, 'nan')) - 1)::INTEGER AS source_system_tab,
        (dense_rank() OVER (ORDER BY coalesce(source_screen_name::VARCHAR, 'nan')) - 1)::INTEGER AS source_screen_name,
        (dense_rank() OVER (ORDER BY coalesce(source_type::VARCHAR, 'nan')) - 1)::INTEGER AS source_type,
        (dense_rank() OVER (ORDER BY coalesce(city::VARCHAR, 'nan')) - 1)::INTEGER AS city,
        (dense_rank() OVER (ORDER BY coalesce(gender::VARCHAR, 'nan')) - 1)::INTEGER AS gender,
        (dense_rank() OVER (ORDER BY coalesce(registered_via::VARCHAR, 'nan')) - 1)::INTEGER AS registered_via,
        (dense_rank() OVER (ORDER BY coalesce(language::VARCHAR, 'nan')) - 1)::INTEGER AS language,
        dense_rank() OVER (ORDER BY coalesce(artist_name::VARCHAR, 'nan')) - 1 AS artist_name,
        dense_rank() OVER (ORDER BY coalesce(composer::VARCHAR, 'nan')) - 1 AS composer,
        dense_rank() OVER (ORDER BY coalesce(lyricist::VARCHAR, 'nan')) - 1 AS lyricist,
        dense_rank() OVER (ORDER BY coalesce(genre_ids::VARCHAR, 'nan')) - 1 AS genre_ids,
        coalesce(expires - registered, 0)::INTEGER AS time_left,
        coalesce(year(registered), 2017)::INTEGER AS reg_year,
        coalesce(month(registered), 1)::INTEGER AS reg_month,
        coalesce(epoch(registered), 0)::BIGINT AS "timestamp"
    FROM plays LEFT JOIN dated USING (msno) LEFT JOIN catalogue USING (song_id)
)
SELECT *,
    count(*) OVER (PARTITION BY msno) AS msno_rec_cnt,
    count(*) OVER (PARTITION BY msno, source_type) / count(*) OVER (PARTITION BY msno) AS msno_source_type_prob,
    count(*) OVER (PARTITION BY msno, source_screen_name) / count(*) OVER (PARTITION BY msno)
        AS msno_source_screen_name_prob
FROM coded
