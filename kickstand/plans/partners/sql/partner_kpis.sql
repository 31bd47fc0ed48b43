-- The revenue goes through text on its way to a double, which gives the nearest one.
SELECT *,
       paid_rides / nullif(fleet_work, 0) AS rides_by_oper,
       paid_rides / nullif(active_users, 0) AS rides_by_user,
       (gmv_rides + gmv_pass)::VARCHAR::DOUBLE / nullif(fleet_work, 0) AS gmv_by_oper,
       fleet_avail / nullif(fleet_work, 0) AS avail_by_oper,
       (gmv_rides + gmv_pass)::DECIMAL(28, 2) AS gmv_total
FROM $metrics_with_passes
