SELECT row_id, nullif(company_revenue, '') AS company_revenue FROM job_postings
