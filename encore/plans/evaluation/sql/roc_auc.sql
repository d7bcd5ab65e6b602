-- Each model's AUC, from the rank sum of its positive plays.
WITH scores AS (
    SELECT model_name, is_logit, score, target
    FROM (SELECT DISTINCT * FROM holdout_scores) JOIN train_plays USING (row_no)
    WHERE NOT isnan(score)
),
ranked AS (
    SELECT model_name, target,
        rank() OVER (PARTITION BY model_name ORDER BY score) + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2
            AS mid_rank
    FROM scores
)
SELECT model_name, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
    (sum(mid_rank * target) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_name
