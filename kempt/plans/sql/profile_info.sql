SELECT CAST(0 AS INTEGER) AS position, '_c0' AS "column", count(_c0) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(1 AS INTEGER) AS position, 'company' AS "column", count(company) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'company_rating' AS "column", count(company_rating) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'job_title' AS "column", count(job_title) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'job_description' AS "column", count(job_description) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'salary_estimate' AS "column", count(salary_estimate) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'company_size' AS "column", count(company_size) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'company_type' AS "column", count(company_type) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'company_sector' AS "column", count(company_sector) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'company_industry' AS "column", count(company_industry) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'company_founded' AS "column", count(company_founded) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'company_revenue' AS "column", count(company_revenue) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'dates' AS "column", count(dates) AS non_null, 'string' AS dtype, count(*) AS rows FROM job_postings
