WITH history AS (
    SELECT d.vendor_code, d.dt, d.gmv_rides, h.gmv_rides::DECIMAL(30, 4) AS past,
           median(past) OVER (PARTITION BY d.vendor_code, d.dt) AS centre
    FROM $franchise_vendor_days AS d JOIN $franchise_vendor_days AS h USING (vendor_code)
    WHERE d.dt - h.dt BETWEEN 1 AND 28
), norms AS (
    SELECT vendor_code, dt, gmv_rides, centre, count(*) AS history_days, median(abs(past - centre)) AS width
    FROM history GROUP BY ALL
)
SELECT vendor_code, dt, gmv_rides, history_days, centre::DOUBLE AS baseline, width::DOUBLE AS spread,
       (gmv_rides - centre)::DOUBLE / spread AS deviation
FROM norms
WHERE history_days >= 14 AND width > 0 AND abs(gmv_rides - centre) > 6 * width
