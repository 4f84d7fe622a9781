SELECT account_id, min(event_time) AS case_start, max(event_time) AS case_end, count(*) AS alert_count,
       max(risk_score) AS max_risk_score
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY account_id ORDER BY event_time) AS case_no
    FROM (
        SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
            PARTITION BY account_id ORDER BY event_time
        ) AS pause
        FROM {on_time_rows} WHERE is_fraud_suspect AND account_id IS NOT NULL
    )
)
GROUP BY account_id, case_no
