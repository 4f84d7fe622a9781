SELECT unnest(list_where(
           ['bronze', 'quarantine', 'silver', 'alerts'],
           [fate <> 'unparsed', fate IN ('unparsed', 'quarantined'), fate IN ('alert', 'clear'), fate = 'alert']
       )) AS table_name,
       transaction_id, account_id, NULL AS previous_id
FROM (
    SELECT fate, fates.transaction_id, if(fate = 'unparsed', try(decode(msg_key)), parsed.account_id) AS account_id
    FROM {messages_to_gold} fates JOIN raw_messages USING (msg_partition, msg_offset)
    LEFT JOIN {parsed_messages} parsed USING (msg_partition, msg_offset)
)
ANTI JOIN {erased_accounts} ON upper(trim(account_id, ' ')) = erased
UNION ALL
SELECT 'travel', transaction_id, account_id, previous_id FROM {impossible_travel: payments = spared_payments}
