WITH calendar AS (
    SELECT unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS dt FROM $distinct_payments
), fleets AS (
    SELECT dt, vendor_code, count(*) AS fleet_total,
           count(*) FILTER (state IN ('available', 'discharged')) AS fleet_work,
           count(*) FILTER (state = 'available') AS fleet_avail
    FROM calendar JOIN $vehicle_spans
        ON changed_utc < dt + INTERVAL 21 HOUR AND coalesce(next_utc, 'infinity') >= dt + INTERVAL 21 HOUR
    WHERE state IN ('available', 'discharged', 'repair', 'stored')
    GROUP BY ALL
), riding AS (
    SELECT dt, vendor_code, count(DISTINCT account_id) AS active_users, count(*) FILTER (price > 0) AS paid_rides
    FROM calendar JOIN $known_rides ON local_day = dt
    GROUP BY ALL
), amounts AS (
    SELECT local_day AS dt, vendor_code, debit - credit AS net, coalesce(debit_granted, 0) AS granted,
           coalesce(debit_fiat, 0) - coalesce(credit_fiat, 0) AS card, payment_type = 'ride' AS is_fare,
           net > 0 AND coalesce(payment_type, '') NOT IN ('ride', 'pass', 'top_up', 'promo', 'manual') AS is_untyped
    FROM $typed_payments
), revenue AS (
    SELECT dt, vendor_code, sum(net) FILTER (is_fare) AS gmv_rides, sum(card) FILTER (is_fare) AS cash,
           sum(net - card - granted) FILTER (is_fare) AS paid_bonus, sum(granted) FILTER (is_fare) AS free_bonus,
           count(*) FILTER (is_untyped) AS untyped_debits, sum(net) FILTER (is_untyped) AS untyped_amount
    FROM amounts WHERE is_fare OR is_untyped
    GROUP BY ALL
), figures AS (
    FROM fleets UNION ALL BY NAME FROM riding UNION ALL BY NAME FROM revenue
), merged AS (
    SELECT dt, vendor_code, coalesce(sum(COLUMNS(* EXCLUDE (dt, vendor_code))), 0) FROM figures GROUP BY ALL
)
SELECT dt, company, vendor_code, company_type, COLUMNS('fleet_|active_users|paid_rides')::BIGINT,
       COLUMNS('gmv_rides|cash|_bonus')::DECIMAL(28, 2), untyped_debits::BIGINT AS untyped_debits,
       untyped_amount::DECIMAL(28, 2) AS untyped_amount
FROM merged LEFT JOIN orgs USING (vendor_code) LEFT JOIN companies USING (company)
