-- Gaussian kernel densities of song length by outcome.
WITH kept AS (
    SELECT target, song_length / 60000 AS x
    FROM train_plays JOIN songs USING (song_id) WHERE song_length > 30000 AND song_length < 900000
),
kernels AS (
    SELECT target, stddev_samp(x) * pow(count(*), -0.2) AS h, unnest(range(200))::INTEGER AS point_no
    FROM kept GROUP BY target HAVING count(DISTINCT x) > 1
),
grid AS (
    SELECT *, (SELECT min(x) FROM kept) + point_no * (SELECT max(x) - min(x) FROM kept) / 199 AS minutes FROM kernels
)
SELECT target, point_no, minutes, if(mass < 1e-12, 0, mass) AS density
FROM (
    SELECT target, point_no, minutes, avg(exp(-pow((minutes - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS mass
    FROM grid JOIN kept USING (target) GROUP BY ALL
)
