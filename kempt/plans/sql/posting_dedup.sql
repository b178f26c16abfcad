SELECT min(row_id) AS row_id, company, company_rating, job_title, job_description, salary_estimate,
  company_size, company_type, company_sector, company_industry, company_founded, company_revenue, dates,
  count(*) AS copies
FROM job_postings
GROUP BY ALL
