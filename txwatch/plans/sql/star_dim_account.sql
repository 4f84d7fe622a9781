SELECT account_id, accounts.account_id IS NOT NULL AS is_listed, customer_name, segment, home_country,
       coalesce(paid, 0) AS txn_count, first_event, last_event, coalesce(devices, 0) AS device_count, usual_channel
FROM accounts FULL JOIN (
    SELECT account_id, count(*) AS paid, min(event_time) AS first_event, max(event_time) AS last_event,
           count(DISTINCT device_id) FILTER (trim(device_id, ' ') <> '') AS devices,
           first(channel ORDER BY uses DESC, channel) AS usual_channel
    FROM (SELECT *, count(channel) OVER (PARTITION BY account_id, channel) AS uses FROM {payments})
    WHERE account_id IS NOT NULL GROUP BY account_id
) USING (account_id)
