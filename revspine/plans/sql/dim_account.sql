SELECT account_id, account_name, country_code, account_created_at, account_status FROM accounts
