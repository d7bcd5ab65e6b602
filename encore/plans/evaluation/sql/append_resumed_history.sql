-- Each run's AUC curve with its segments laid end to end.
WITH steps AS (
    SELECT run_id, split_name, segment_no, try_cast(fields[1] AS INTEGER) AS iteration,
        arg_max(try_cast(fields[3] AS DOUBLE), line_no) AS auc
    FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM metric_log_lines)
    WHERE regexp_full_match(fields[1], '[0-9]{1,9}')
        AND regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(fields[3] AS DOUBLE))
    GROUP BY ALL
),
segments AS (
    SELECT run_id, segment_no,
        (sum(max(iteration) + 1) OVER (PARTITION BY run_id ORDER BY segment_no) - max(iteration) - 1)::BIGINT
            AS resume_point
    FROM steps GROUP BY run_id, segment_no
)
SELECT run_id, split_name, resume_point + iteration AS overall_iteration, segment_no, iteration, resume_point, auc
FROM steps JOIN segments USING (run_id, segment_no)
