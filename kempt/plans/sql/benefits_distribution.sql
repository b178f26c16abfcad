WITH kept AS (
  SELECT row_id, regexp_replace(regexp_replace(company, '[\t\n\x0B\f\r\x{85}\p{Z}]*\p{Nd}+(\.\p{Nd}+)?\n?$', ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS company, company_rating, job_title, job_description, salary_estimate,
    company_size, company_type, company_sector, company_industry, company_founded, company_revenue, dates
  FROM job_postings
  WHERE regexp_replace(regexp_replace(company, '[\t\n\x0B\f\r\x{85}\p{Z}]*\p{Nd}+(\.\p{Nd}+)?\n?$', ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
),
tagged AS (
  SELECT row_id, company, (CASE WHEN regexp_matches(company_rating, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(company_rating, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS company_rating, job_title,
    (CASE WHEN regexp_matches(replace(regexp_extract(salary_estimate, '([\p{Nd},.]+)', 1), ',', ''), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(replace(regexp_extract(salary_estimate, '([\p{Nd},.]+)', 1), ',', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS salary_estimate,
    company_size, company_type, company_sector, company_industry,
    (CASE WHEN (CASE WHEN regexp_matches(company_founded, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(company_founded, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(company_founded, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(company_founded, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_matches(company_founded, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(company_founded, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS BIGINT) END) AS company_founded,
    nullif(company_revenue, '') AS company_revenue,
    CAST(DATE '1970-01-01' + CAST(floor(epoch((CASE WHEN regexp_matches(dates, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN TRY_CAST((CASE WHEN regexp_matches(dates, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN dates WHEN regexp_matches(dates, '[T ][0-9]{2}:[0-9]{2}') THEN dates || 'Z' ELSE dates || ' 00:00:00Z' END) AS TIMESTAMPTZ) END)) / 86400) AS INTEGER) AS VARCHAR) AS dates,
    (CASE WHEN job_description IS NOT NULL THEN nullif(concat_ws(', ',
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Python)($|[^\p{L}\p{N}_])') THEN 'Python' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:SQL)($|[^\p{L}\p{N}_])') THEN 'SQL' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Spark)($|[^\p{L}\p{N}_])') THEN 'Spark' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Snowflake)($|[^\p{L}\p{N}_])') THEN 'Snowflake' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:AWS)($|[^\p{L}\p{N}_])') THEN 'AWS' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Java)($|[^\p{L}\p{N}_])') THEN 'Java' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:JavaScript)($|[^\p{L}\p{N}_])') THEN 'JavaScript' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Scala)($|[^\p{L}\p{N}_])') THEN 'Scala' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Tableau)($|[^\p{L}\p{N}_])') THEN 'Tableau' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:ETL)($|[^\p{L}\p{N}_])') THEN 'ETL' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Talend)($|[^\p{L}\p{N}_])') THEN 'Talend' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Informatica)($|[^\p{L}\p{N}_])') THEN 'Informatica' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:BigQuery)($|[^\p{L}\p{N}_])') THEN 'BigQuery' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:PowerBI)($|[^\p{L}\p{N}_])') THEN 'PowerBI' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Looker)($|[^\p{L}\p{N}_])') THEN 'Looker' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Redshift)($|[^\p{L}\p{N}_])') THEN 'Redshift' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:DBT)($|[^\p{L}\p{N}_])') THEN 'DBT' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Airflow)($|[^\p{L}\p{N}_])') THEN 'Airflow' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:HIVE)($|[^\p{L}\p{N}_])') THEN 'HIVE' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Azure)($|[^\p{L}\p{N}_])') THEN 'Azure' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:GCP)($|[^\p{L}\p{N}_])') THEN 'GCP' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Docker)($|[^\p{L}\p{N}_])') THEN 'Docker' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Kubernetes)($|[^\p{L}\p{N}_])') THEN 'Kubernetes' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Kafka)($|[^\p{L}\p{N}_])') THEN 'Kafka' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:MongoDB)($|[^\p{L}\p{N}_])') THEN 'MongoDB' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:PostgreSQL)($|[^\p{L}\p{N}_])') THEN 'PostgreSQL' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:MySQL)($|[^\p{L}\p{N}_])') THEN 'MySQL' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Oracle)($|[^\p{L}\p{N}_])') THEN 'Oracle' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Cassandra)($|[^\p{L}\p{N}_])') THEN 'Cassandra' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Redis)($|[^\p{L}\p{N}_])') THEN 'Redis' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Terraform)($|[^\p{L}\p{N}_])') THEN 'Terraform' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Jenkins)($|[^\p{L}\p{N}_])') THEN 'Jenkins' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Git)($|[^\p{L}\p{N}_])') THEN 'Git' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Linux)($|[^\p{L}\p{N}_])') THEN 'Linux' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Hadoop)($|[^\p{L}\p{N}_])') THEN 'Hadoop' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Pandas)($|[^\p{L}\p{N}_])') THEN 'Pandas' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:NumPy)($|[^\p{L}\p{N}_])') THEN 'NumPy' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:TensorFlow)($|[^\p{L}\p{N}_])') THEN 'TensorFlow' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:PyTorch)($|[^\p{L}\p{N}_])') THEN 'PyTorch' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Scikit\-learn)($|[^\p{L}\p{N}_])') THEN 'Scikit-learn' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:R)($|[^\p{L}\p{N}_])') THEN 'R' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:SAS)($|[^\p{L}\p{N}_])') THEN 'SAS' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:SPSS)($|[^\p{L}\p{N}_])') THEN 'SPSS' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Excel)($|[^\p{L}\p{N}_])') THEN 'Excel' END), '') END) AS skills,
    (CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:entry|0[-\t\n\x0B\f\r\x{85}\p{Z}]?to[-\t\n\x0B\f\r\x{85}\p{Z}]?2[\t\n\x0B\f\r\x{85}\p{Z}]+years?|under[\t\n\x0B\f\r\x{85}\p{Z}]+1[\t\n\x0B\f\r\x{85}\p{Z}]+year|junior|fresher|0[-\t\n\x0B\f\r\x{85}\p{Z}]?2[\t\n\x0B\f\r\x{85}\p{Z}]+years?)($|[^\p{L}\p{N}_])') THEN 'Entry' WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:mid|3[-\t\n\x0B\f\r\x{85}\p{Z}]?to[-\t\n\x0B\f\r\x{85}\p{Z}]?5[\t\n\x0B\f\r\x{85}\p{Z}]+years?|intermediate|3[-\t\n\x0B\f\r\x{85}\p{Z}]?5[\t\n\x0B\f\r\x{85}\p{Z}]+years?)($|[^\p{L}\p{N}_])') THEN 'Mid' WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:senior|lead|6\+?[\t\n\x0B\f\r\x{85}\p{Z}]+years?|8\+?[\t\n\x0B\f\r\x{85}\p{Z}]+years?|manager|principal|staff|architect)($|[^\p{L}\p{N}_])') THEN 'Senior' END) AS experience_level,
    (CASE WHEN job_description IS NOT NULL THEN nullif(concat_ws(', ',
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:full[-\t\n\x0B\f\r\x{85}\p{Z}]?time)($|[^\p{L}\p{N}_])') THEN 'Full-time' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:part[-\t\n\x0B\f\r\x{85}\p{Z}]?time)($|[^\p{L}\p{N}_])') THEN 'Part-time' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:contract)($|[^\p{L}\p{N}_])') THEN 'Contract' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:intern(ship)?)($|[^\p{L}\p{N}_])') THEN 'Internship' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:remote)($|[^\p{L}\p{N}_])') THEN 'Remote' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:hybrid)($|[^\p{L}\p{N}_])') THEN 'Hybrid' END), '') END) AS job_type,
    (CASE WHEN job_description IS NOT NULL THEN nullif(concat_ws(', ',
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:insurance|medical|dental|vision|health)($|[^\p{L}\p{N}_])') THEN 'Insurance' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:bonus|incentive|commission)($|[^\p{L}\p{N}_])') THEN 'Bonus' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:retirement|401k|pension)($|[^\p{L}\p{N}_])') THEN 'Retirement' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:stock|equity|shares|rsu)($|[^\p{L}\p{N}_])') THEN 'Stock' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:assistance|support|help)($|[^\p{L}\p{N}_])') THEN 'Assistance' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:development|training|education|learning)($|[^\p{L}\p{N}_])') THEN 'Development' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:vacation|pto|paid time off|leave)($|[^\p{L}\p{N}_])') THEN 'Vacation' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:flexible|work from home|wfh)($|[^\p{L}\p{N}_])') THEN 'Flexible' END), '') END) AS benefits,
    CASE WHEN contains(salary_estimate, 'yr') THEN 'per year' WHEN contains(salary_estimate, 'hr') THEN 'per hour' END AS salary_unit,
    CASE WHEN contains(salary_estimate, '$') THEN '$' END AS currency
  FROM kept
),
medians AS (
  SELECT company, job_title, experience_level, median(salary_estimate) AS m
  FROM tagged
  WHERE salary_estimate > 0 AND company IS NOT NULL AND job_title IS NOT NULL AND experience_level IS NOT NULL
  GROUP BY company, job_title, experience_level
),
imputed AS (
  SELECT t.* REPLACE (CASE WHEN t.salary_estimate > 0 THEN t.salary_estimate ELSE m.m END AS salary_estimate)
  FROM tagged t LEFT JOIN medians m
    ON t.company = m.company AND t.job_title = m.job_title AND t.experience_level = m.experience_level
),
clean AS (
  SELECT row_id, company, company_rating, job_title, salary_estimate,
    coalesce(company_size, last_value(company_size IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(company_size IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS company_size,
    coalesce(company_type, last_value(company_type IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(company_type IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS company_type,
    coalesce(company_sector, last_value(company_sector IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(company_sector IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS company_sector,
    coalesce(company_industry, last_value(company_industry IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(company_industry IGNORE NULLS) OVER (PARTITION BY company ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS company_industry,
    company_founded, company_revenue, dates, skills, experience_level, job_type, benefits, salary_unit, currency
  FROM imputed
)
SELECT t AS Benefit, count(*) AS Count FROM (SELECT unnest(string_split(benefits, ', ')) AS t FROM clean WHERE benefits IS NOT NULL) GROUP BY 1
