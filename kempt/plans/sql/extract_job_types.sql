SELECT row_id, (CASE WHEN job_description IS NOT NULL THEN nullif(concat_ws(', ',
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:full[-\t\n\x0B\f\r\x{85}\p{Z}]?time)($|[^\p{L}\p{N}_])') THEN 'Full-time' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:part[-\t\n\x0B\f\r\x{85}\p{Z}]?time)($|[^\p{L}\p{N}_])') THEN 'Part-time' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:contract)($|[^\p{L}\p{N}_])') THEN 'Contract' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:intern(ship)?)($|[^\p{L}\p{N}_])') THEN 'Internship' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:remote)($|[^\p{L}\p{N}_])') THEN 'Remote' END,
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:hybrid)($|[^\p{L}\p{N}_])') THEN 'Hybrid' END), '') END) AS job_type FROM job_postings
