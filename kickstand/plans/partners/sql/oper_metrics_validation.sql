WITH checked AS (
    SELECT dt,
           company IS NULL OR vendor_code IS NULL AS no_key,
           (fleet_total < 0 OR fleet_work < 0 OR fleet_avail < 0 OR active_users < 0 OR paid_rides < 0
               OR gmv_rides < 0 OR cash < 0 OR paid_bonus < 0 OR free_bonus < 0) IS TRUE AS negative,
           (fleet_avail > fleet_work OR fleet_work > fleet_total) IS TRUE AS disordered,
           (paid_rides > 0 AND active_users = 0) IS TRUE AS no_users,
           coalesce(gmv_rides, 0) <> coalesce(cash, 0) + coalesce(paid_bonus, 0) + coalesce(free_bonus, 0) AS mismatch,
           no_key OR negative OR disordered OR no_users OR mismatch AS faulty
    FROM oper_metrics
)
SELECT dt, count(*) FILTER (NOT faulty) AS accepted, count(*) FILTER (faulty) AS rejected,
       count(*) FILTER (no_key) AS missing_key, count(*) FILTER (negative) AS negative_value,
       count(*) FILTER (disordered) AS fleet_order, count(*) FILTER (no_users) AS rides_without_users,
       count(*) FILTER (mismatch) AS parts_mismatch
FROM checked
GROUP BY dt
