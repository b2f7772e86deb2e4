SELECT run_id, date_trunc('month', started_at) AS report_month FROM job_runs WHERE task = 'insight_report'
