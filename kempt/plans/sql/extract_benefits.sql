SELECT row_id, (CASE WHEN job_description IS NOT NULL THEN nullif(concat_ws(', ',
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:insurance|medical|dental|vision|health)($|[^\p{L}\p{N}_])') THEN 'Insurance' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:bonus|incentive|commission)($|[^\p{L}\p{N}_])') THEN 'Bonus' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:retirement|401k|pension)($|[^\p{L}\p{N}_])') THEN 'Retirement' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:stock|equity|shares|rsu)($|[^\p{L}\p{N}_])') THEN 'Stock' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:assistance|support|help)($|[^\p{L}\p{N}_])') THEN 'Assistance' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:development|training|education|learning)($|[^\p{L}\p{N}_])') THEN 'Development' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:vacation|pto|paid time off|leave)($|[^\p{L}\p{N}_])') THEN 'Vacation' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:flexible|work from home|wfh)($|[^\p{L}\p{N}_])') THEN 'Flexible' END), '') END) AS benefits FROM job_postings
