WITH activity AS (
    SELECT DISTINCT account_number, month, min(month) OVER (PARTITION BY account_number) AS cohort_month
    FROM ${dated_entries}
), grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM activity))))::INTEGER
               AS months_since
    FROM (SELECT cohort_month, count(DISTINCT account_number) AS cohort_size FROM activity GROUP BY ALL)
)
SELECT g.cohort_month, months_since, cohort_size, count(account_number) AS active_accounts,
       active_accounts / cohort_size AS retention
FROM grid g LEFT JOIN activity a
  ON a.cohort_month = g.cohort_month AND date_diff('month', a.cohort_month, a.month) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
