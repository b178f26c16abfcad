SELECT row_id, regexp_replace(regexp_replace(company, '[\t\n\x0B\f\r\x{85}\p{Z}]*\p{Nd}+(\.\p{Nd}+)?\n?$', ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS company FROM job_postings
