-- The ten most played songs.
SELECT row_number() OVER (ORDER BY count(*) DESC, song_id)::INTEGER AS rank_no, song_id, count(*) AS n_plays
FROM train_plays GROUP BY song_id QUALIFY rank_no <= 10
