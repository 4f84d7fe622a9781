SELECT transaction_id, account_id, event_time,
       if(account_id IS NULL OR event_time IS NULL, 0, count(*) OVER (
           PARTITION BY account_id ORDER BY epoch_us(event_time) RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW
       )) AS velocity_count,
       velocity_count > 5 AS high_velocity
FROM {payments}
