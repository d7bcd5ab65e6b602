-- Histograms of song length and age by outcome.
WITH kept AS (
    SELECT 'minutes' AS variable, 50 AS bins, 60000 AS unit, song_length::BIGINT AS value, target
    FROM train_plays JOIN songs USING (song_id) WHERE song_length > 30000 AND song_length < 900000
    UNION ALL
    SELECT 'age', 30, 1, bd, target FROM train_plays JOIN members USING (msno) WHERE bd > 10 AND bd < 80
),
spans AS (SELECT variable, bins, unit, min(value) AS low, max(value) - min(value) AS span FROM kept GROUP BY ALL),
binned AS (
    SELECT variable, target, least((value - low) * bins // greatest(span, 1), bins - 1) AS bin_no
    FROM kept JOIN spans USING (variable, bins)
)
SELECT variable, bin_no::INTEGER AS bin_no,
    (low + bin_no * span / bins) / unit AS bin_low,
    (low + (bin_no + 1) * span / bins) / unit AS bin_high,
    count(*) FILTER (target = 1) AS n_replay, count(*) FILTER (target = 0) AS n_no_replay
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM spans) LEFT JOIN binned USING (variable, bin_no)
GROUP BY ALL
