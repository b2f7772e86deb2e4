WITH files AS (
  SELECT source_file, min(landed_at) AS landed_at FROM property_docs GROUP BY source_file
), done AS (
  SELECT * FROM job_runs WHERE status = 'succeeded'
), built AS (
  SELECT r.run_id, r.task, r.started_at,
    (SELECT max({'at': f.started_at, 'id': f.run_id}) FROM done f WHERE f.task = 'refresh' AND f.started_at < r.started_at) AS refresh
  FROM done r WHERE r.task IN ('insight_report', 'valuation_update')
)
SELECT run_id, task, started_at, refresh.id AS refresh_run_id,
  count(*) FILTER (landed_at < refresh.at) AS files,
  max(landed_at) FILTER (landed_at < refresh.at) AS newest_landed_at,
  count(landed_at) FILTER (refresh IS NULL OR landed_at >= refresh.at) AS missed_files,
  min(landed_at) FILTER (refresh IS NULL OR landed_at >= refresh.at) AS oldest_missed_at
FROM built LEFT JOIN files ON landed_at < started_at
GROUP BY run_id, task, started_at, refresh
