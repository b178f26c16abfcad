SELECT row_id, (CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:entry|0[-\t\n\x0B\f\r\x{85}\p{Z}]?to[-\t\n\x0B\f\r\x{85}\p{Z}]?2[\t\n\x0B\f\r\x{85}\p{Z}]+years?|under[\t\n\x0B\f\r\x{85}\p{Z}]+1[\t\n\x0B\f\r\x{85}\p{Z}]+year|junior|fresher|0[-\t\n\x0B\f\r\x{85}\p{Z}]?2[\t\n\x0B\f\r\x{85}\p{Z}]+years?)($|[^\p{L}\p{N}_])') THEN 'Entry' WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:mid|3[-\t\n\x0B\f\r\x{85}\p{Z}]?to[-\t\n\x0B\f\r\x{85}\p{Z}]?5[\t\n\x0B\f\r\x{85}\p{Z}]+years?|intermediate|3[-\t\n\x0B\f\r\x{85}\p{Z}]?5[\t\n\x0B\f\r\x{85}\p{Z}]+years?)($|[^\p{L}\p{N}_])') THEN 'Mid' WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:senior|lead|6\+?[\t\n\x0B\f\r\x{85}\p{Z}]+years?|8\+?[\t\n\x0B\f\r\x{85}\p{Z}]+years?|manager|principal|staff|architect)($|[^\p{L}\p{N}_])') THEN 'Senior' END) AS experience_level FROM job_postings
