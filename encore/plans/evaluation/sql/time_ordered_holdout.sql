-- The latest fifth and the latest tenth of the labelled plays, rounded up.
SELECT row_no, msno, song_id, target, 5 * later < total AS is_val_20, 10 * later < total AS is_val_10
FROM (SELECT *, row_number() OVER (ORDER BY row_no DESC) - 1 AS later, count(*) OVER () AS total FROM train_plays)
