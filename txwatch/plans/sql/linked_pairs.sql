-- Every ordered pair of accounts that share a device.
WITH uses AS (
    SELECT DISTINCT account_id, device_id FROM transactions
    WHERE trim(account_id, ' ') <> '' AND trim(device_id, ' ') <> ''
)
SELECT DISTINCT one.account_id, other.account_id AS neighbour
FROM uses one JOIN uses other USING (device_id) WHERE one.account_id <> other.account_id
