WITH quarter AS (SELECT * FROM $metrics_by_type WHERE dt >= DATE '2024-09-01' AND dt < DATE '2024-12-01')
SELECT 1 AS run_no, * FROM quarter WHERE dt = DATE '2024-11-15' AND company_type = 'Franchise'
UNION ALL
SELECT 2, * FROM quarter WHERE company_type IN ('Franchise', 'Own')
UNION ALL
SELECT 3, * FROM quarter WHERE company_type IN ('Agent', 'Own'' OR ''1''=''1')
