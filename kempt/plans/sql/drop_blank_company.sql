WITH kept AS (
  SELECT row_id, regexp_replace(regexp_replace(company, '[\t\n\x0B\f\r\x{85}\p{Z}]*\p{Nd}+(\.\p{Nd}+)?\n?$', ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS company, company_rating, job_title, job_description, salary_estimate,
    company_size, company_type, company_sector, company_industry, company_founded, company_revenue, dates
  FROM job_postings
  WHERE regexp_replace(regexp_replace(company, '[\t\n\x0B\f\r\x{85}\p{Z}]*\p{Nd}+(\.\p{Nd}+)?\n?$', ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
)
SELECT row_id, company FROM kept
