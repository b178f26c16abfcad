SELECT row_id, company, company_rating, job_title, salary_estimate, company_size, company_type, company_sector, company_industry, company_founded, company_revenue, dates FROM job_postings
