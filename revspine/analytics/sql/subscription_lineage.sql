WITH RECURSIVE records AS (
    SELECT subscription_id, min(account_id) AS account_id, min(start_date) AS start_date, max(end_date) AS end_date
    FROM subscriptions
    WHERE subscription_id IS NOT NULL
    GROUP BY subscription_id
),
links AS (
    SELECT subscription_id, start_date,
           (SELECT min(p.subscription_id) FROM records p
            WHERE p.account_id = r.account_id AND p.end_date = r.start_date AND p.start_date < r.start_date)
               AS predecessor_id
    FROM records r
),
chains AS (
    SELECT subscription_id, predecessor_id, subscription_id AS root_id, 0 AS depth, start_date AS contract_start
    FROM links
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT l.subscription_id, l.predecessor_id, root_id, depth + 1, contract_start
    FROM links l JOIN chains c ON c.subscription_id = l.predecessor_id
)
SELECT * FROM chains
