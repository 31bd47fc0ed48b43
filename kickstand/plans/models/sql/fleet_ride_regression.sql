-- The three normal equations, solved in whole numbers by Cramer's rule. w is 0 or 1, so the sum of its squares is w.
WITH observed AS (
    SELECT vendor_code, fleet_avail, paid_rides, (isodow(dt) >= 6)::INTEGER AS weekend
    FROM $franchise_vendor_days WHERE paid_rides > 0
), sums AS (
    SELECT vendor_code, count(*) AS n, sum(fleet_avail) AS x, sum(weekend) AS w, sum(paid_rides) AS y,
           sum(fleet_avail * fleet_avail) AS xx, sum(fleet_avail * weekend) AS xw,
           sum(fleet_avail * paid_rides) AS xy, sum(weekend * paid_rides) AS wy,
           n * (xx * w - xw * xw) - x * (x * w - xw * w) + w * (x * xw - xx * w) AS determinant
    FROM observed GROUP BY vendor_code
)
SELECT vendor_code, n AS n_days,
       (y * (xx * w - xw * xw) - x * (xy * w - xw * wy) + w * (xy * xw - xx * wy)) / determinant AS intercept,
       (n * (xy * w - xw * wy) - y * (x * w - xw * w) + w * (x * wy - xy * w)) / determinant AS per_vehicle,
       (n * (xx * wy - xy * xw) - x * (x * wy - xy * w) + y * (x * xw - xx * w)) / determinant AS weekend_lift
FROM sums
WHERE n >= 10 AND determinant <> 0
