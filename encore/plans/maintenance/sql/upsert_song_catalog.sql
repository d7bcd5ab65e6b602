-- The catalogue after each song's latest good delivery.
WITH catalogue AS (
    SELECT * REPLACE (
        if(isnan(song_length), NULL, song_length) AS song_length,
        if(isnan(language), NULL, language) AS language
    )
    FROM songs
),
lines AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM (SELECT DISTINCT * FROM song_csv_lines WHERE line_text <> '')
),
bound AS (
    SELECT file_name, line_no, len(fields) = len(names) AS well_formed,
        fields[list_position(names, 'song_id')] AS song_id,
        fields[list_position(names, 'song_length')] AS song_length,
        fields[list_position(names, 'genre_ids')] AS genre_ids,
        fields[list_position(names, 'artist_name')] AS artist_name,
        fields[list_position(names, 'composer')] AS composer,
        fields[list_position(names, 'lyricist')] AS lyricist,
        fields[list_position(names, 'language')] AS language
    FROM (
        SELECT file_name, line_no,
            [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN field END
             FOR field IN fields] AS fields
        FROM lines WHERE line_no <> 1
    )
    LEFT JOIN (SELECT file_name, fields AS names FROM lines WHERE line_no = 1) USING (file_name)
),
judged AS (
    SELECT *,
        CASE WHEN well_formed IS NOT TRUE THEN 'malformed'
             WHEN song_id IS NULL THEN 'no_key'
             WHEN NOT regexp_full_match(song_length, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               OR NOT regexp_full_match(language, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_number'
             ELSE 'ok'
        END AS status
    FROM bound
),
changes AS (
    SELECT song_id, try_cast(song_length AS DOUBLE) AS song_length, genre_ids, artist_name, composer, lyricist,
        try_cast(language AS DOUBLE) AS language,
        if(song_id IN (SELECT song_id FROM songs), 'updated', 'inserted') AS change_type, file_name
    FROM judged WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept', NULL FROM catalogue ANTI JOIN changes USING (song_id)
