WITH cells AS (
    UNPIVOT report_history ON n_transactions, n_users, fine, gmv, compensation INTO NAME field VALUE cell
), numbers AS (
    SELECT row_no, field, replace(replace(cell, chr(160), ''), ',', '.') AS plain,
           CASE WHEN regexp_full_match(plain, '-?[0-9]{1,15}(\.[0-9]{1,15})?') THEN plain::DECIMAL(30, 15) END AS n
    FROM cells
), typed AS (
    SELECT row_no,
           max(n) FILTER (field = 'n_transactions' AND n = floor(n))::BIGINT AS n_transactions,
           max(n) FILTER (field = 'n_users' AND n = floor(n))::BIGINT AS n_users,
           round(max(n) FILTER (field = 'fine'), 2)::DECIMAL(28, 2) AS fine,
           round(max(n) FILTER (field = 'gmv'), 2)::DECIMAL(28, 2) AS gmv,
           round(max(n) FILTER (field = 'compensation'), 2)::DECIMAL(28, 2) AS compensation
    FROM numbers
    GROUP BY row_no
)
SELECT *, (5 - list_count([n_transactions, n_users, fine, gmv, compensation]))::INTEGER AS bad_cells FROM typed
