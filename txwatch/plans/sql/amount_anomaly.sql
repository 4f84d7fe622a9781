SELECT transaction_id, account_id, event_time, coalesce(earlier, 0) AS history_count, z_score,
       coalesce(z_score > 3, false) AS amount_anomaly
FROM {payments} LEFT JOIN (
    SELECT transaction_id, account_id, event_time, count(*) OVER past AS earlier,
           CASE WHEN min(amount) OVER past < max(amount) OVER past
                THEN (amount - avg(amount) OVER past) / stddev_samp(amount) OVER past END AS z_score
    FROM {payments}
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL AND abs(amount) < 1e12
    WINDOW past AS (
        PARTITION BY account_id ORDER BY epoch_us(event_time) RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING
    )
) USING (transaction_id, account_id, event_time)
