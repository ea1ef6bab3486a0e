-- Jobs whose current status is 'failed', with stage and date from the id.
WITH cur AS (
    SELECT job_id, job_status, execution_time FROM (SELECT DISTINCT * FROM job_log)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY execution_time DESC, (job_status = 'failed') DESC, job_status DESC) = 1
)
SELECT job_id, regexp_extract(job_id, '^(.*)_[^_]*$', 1) AS stage,
    CASE WHEN regexp_full_match(right(job_id, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(right(job_id, 10) AS DATE) END AS trade_dt,
    execution_time AS failed_at
FROM cur WHERE job_status = 'failed'
