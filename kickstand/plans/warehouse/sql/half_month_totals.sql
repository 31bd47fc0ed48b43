SELECT * FROM $month_period_totals WHERE anchor = DATE '2024-11-20' AND period_name = 'half_month'
