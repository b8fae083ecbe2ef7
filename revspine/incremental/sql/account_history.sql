WITH events AS (
    SELECT account_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, country_code, account_status
    FROM accounts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY country_code NULLS FIRST, account_status NULLS FIRST) = 1
    UNION ALL
    SELECT account_id, changed_at, is_deleted, upper(country), lower(status)
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    FROM events
    WINDOW timeline AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER timeline
        OR country_code IS DISTINCT FROM lag(country_code) OVER timeline
        OR account_status IS DISTINCT FROM lag(account_status) OVER timeline
)
SELECT account_id, (count_if(NOT is_deleted) OVER timeline)::INT AS version, country_code, account_status,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW timeline AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
