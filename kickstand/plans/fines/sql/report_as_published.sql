SELECT * REPLACE (
    coalesce(City, '0') AS City, coalesce(Company, '0') AS Company, coalesce(INN, '0') AS INN,
    coalesce(Currency, '0') AS Currency
)
FROM $fine_report
