-- Type, missing values, distinct values and an example per column of the joined train table.
WITH catalogue AS (
    SELECT * REPLACE (
        if(isnan(song_length), NULL, song_length) AS song_length,
        if(isnan(language), NULL, language) AS language
    )
    FROM songs
),
cells AS (
    SELECT row_no, unnest([
        ['row_no', 'bigint', row_no::VARCHAR],
        ['msno', 'string', msno],
        ['song_id', 'string', song_id],
        ['source_system_tab', 'string', source_system_tab],
        ['source_screen_name', 'string', source_screen_name],
        ['source_type', 'string', source_type],
        ['target', 'int', target::VARCHAR],
        ['city', 'int', city::VARCHAR],
        ['bd', 'int', bd::VARCHAR],
        ['gender', 'string', gender],
        ['registered_via', 'int', registered_via::VARCHAR],
        ['registration_init_time', 'bigint', registration_init_time::VARCHAR],
        ['expiration_date', 'bigint', expiration_date::VARCHAR],
        ['song_length', 'double', song_length::VARCHAR],
        ['genre_ids', 'string', genre_ids],
        ['artist_name', 'string', artist_name],
        ['composer', 'string', composer],
        ['lyricist', 'string', lyricist],
        ['language', 'double', language::VARCHAR]
    ]) AS cell
    FROM train_plays LEFT JOIN members USING (msno) LEFT JOIN catalogue USING (song_id)
)
SELECT cell[1] AS column_name, cell[2] AS data_type, count(*) AS n_rows,
    count(*) - count(cell[3]) AS null_count,
    100 * null_count / n_rows AS null_percent,
    count(DISTINCT cell[3]) AS n_distinct,
    left(arg_min(cell, row_no)[3], 50) AS example_value
FROM cells GROUP BY cell[1], cell[2]
