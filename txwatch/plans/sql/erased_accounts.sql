SELECT upper(trim(account_id, ' ')) AS erased FROM erasure_requests WHERE erased <> ''
