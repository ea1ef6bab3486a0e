-- Current status per job id: latest execution time, 'failed' wins ties, repeats once.
SELECT job_id, job_status, execution_time FROM (SELECT DISTINCT * FROM job_log)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY execution_time DESC, (job_status = 'failed') DESC, job_status DESC) = 1
