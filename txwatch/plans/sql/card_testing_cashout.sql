SELECT cashout.transaction_id, account_id, cashout.event_time, cashout.amount, count(*) AS probe_count,
       min(probe.event_time) AS first_probe, max(probe.event_time) AS last_probe
FROM {payments} cashout JOIN {payments} probe USING (account_id)
WHERE cashout.high_amount_flag AND probe.card_testing_flag
  AND epoch_us(cashout.event_time) - epoch_us(probe.event_time) BETWEEN 1 AND 3600000000
GROUP BY ALL HAVING count(*) >= 3
