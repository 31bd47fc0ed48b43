SELECT * FROM oper_metrics WHERE company_type = 'Franchise'
