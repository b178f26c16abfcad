SELECT row_id, (CASE WHEN job_description IS NOT NULL THEN nullif(concat_ws(', ',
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
      CASE WHEN regexp_matches(job_description, '(?i)(^|[^\p{L}\p{N}_])(?:Excel)($|[^\p{L}\p{N}_])') THEN 'Excel' END), '') END) AS skills FROM job_postings
