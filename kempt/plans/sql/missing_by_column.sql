SELECT '_c0' AS "Column", count(*) - count(_c0) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'company' AS "Column", count(*) - count(company) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'company_rating' AS "Column", count(*) - count(company_rating) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'job_title' AS "Column", count(*) - count(job_title) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'job_description' AS "Column", count(*) - count(job_description) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'salary_estimate' AS "Column", count(*) - count(salary_estimate) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'company_size' AS "Column", count(*) - count(company_size) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'company_type' AS "Column", count(*) - count(company_type) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'company_sector' AS "Column", count(*) - count(company_sector) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'company_industry' AS "Column", count(*) - count(company_industry) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'company_founded' AS "Column", count(*) - count(company_founded) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'company_revenue' AS "Column", count(*) - count(company_revenue) AS Missing_Count FROM job_postings
UNION ALL
SELECT 'dates' AS "Column", count(*) - count(dates) AS Missing_Count FROM job_postings
