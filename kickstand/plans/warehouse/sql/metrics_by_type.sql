SELECT dt, company_type, count(*) AS metric_rows, coalesce(sum(paid_rides), 0)::BIGINT AS paid_rides,
       coalesce(sum(gmv_rides), 0)::DECIMAL(28, 2) AS gmv_rides
FROM oper_metrics
GROUP BY ALL
