WITH expected AS (SELECT unnest((SELECT list(DISTINCT dt) FROM oper_metrics)) AS dt, * FROM $live_chats)
SELECT * FROM expected ANTI JOIN $franchise_metrics USING (dt, company)
