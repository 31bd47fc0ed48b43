-- Each payment once, with the values that many statements derive from it.
SELECT DISTINCT *,
       CAST(created_utc + INTERVAL 3 HOUR AS DATE) AS local_day,
       CAST(date_trunc('month', local_day) AS DATE) AS month_start,
       coalesce(debit_culture, credit_culture) AS culture,
       CAST(coalesce(debit_bonus, 0) + coalesce(debit_fiat, 0) AS DECIMAL(28, 2)) AS debit,
       CAST(coalesce(credit_bonus, 0) + coalesce(credit_fiat, 0) AS DECIMAL(28, 2)) AS credit,
       CASE WHEN coalesce(bonus_before, 0) <= 0 THEN 0 ELSE least(bonus_before, debit) END AS covered,
       coalesce(contains(comment_text, 'штраф'), false) AS is_fine,
       coalesce(contains(lower(comment_text), 'штраф'), false) AS is_fine_in_any_case
FROM payments
