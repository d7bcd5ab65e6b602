-- Each model's mean cross-entropy.
WITH scores AS (
    SELECT model_name, is_logit, score, target
    FROM (SELECT DISTINCT * FROM holdout_scores) JOIN train_plays USING (row_no)
    WHERE NOT isnan(score)
)
SELECT model_name, count(*) AS n_scored,
    avg(CASE WHEN is_logit THEN greatest(score, 0) - score * target + ln(1 + exp(-abs(score)))
             ELSE -ln(least(greatest(if(target = 1, score, 1 - score), 1e-15), 1))
        END) AS logloss
FROM scores WHERE isfinite(score) GROUP BY model_name
