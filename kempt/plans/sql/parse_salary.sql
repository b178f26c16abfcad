SELECT row_id,
  (CASE WHEN regexp_matches(replace(regexp_extract(salary_estimate, '([\p{Nd},.]+)', 1), ',', ''), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$') THEN TRY_CAST(regexp_replace(replace(regexp_extract(salary_estimate, '([\p{Nd},.]+)', 1), ',', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS salary_estimate,
  CASE WHEN contains(salary_estimate, 'yr') THEN 'per year' WHEN contains(salary_estimate, 'hr') THEN 'per hour' END AS salary_unit,
  CASE WHEN contains(salary_estimate, '$') THEN '$' END AS currency
FROM job_postings
