WITH kept AS (
  SELECT row_id, regexp_replace(regexp_replace(company, '[\t\n\x0B\f\r\x{85}\p{Z}]*\p{Nd}+(\.\p{Nd}+)?\n?$', ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS company, company_rating, job_title, job_description, salary_estimate,
    company_size, company_type, company_sector, company_industry, company_founded, company_revenue, dates
  FROM job_postings
  WHERE regexp_replace(regexp_replace(company, '[\t\n\x0B\f\r\x{85}\p{Z}]*\p{Nd}+(\.\p{Nd}+)?\n?$', ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
)
SELECT row_id, coalesce(company_size, last_value(company_size IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(company_size IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS company_size, coalesce(company_type, last_value(company_type IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(company_type IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS company_type, coalesce(company_sector, last_value(company_sector IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(company_sector IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS company_sector, coalesce(company_industry, last_value(company_industry IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(company_industry IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS company_industry FROM kept
