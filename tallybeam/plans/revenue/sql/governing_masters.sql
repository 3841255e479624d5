-- The one master row that governs each job number, with its cost share.
SELECT j.*, r.cost_rate, floor(epoch(j.date_stamp::TIME))::INTEGER AS created_seconds
FROM current_jobs j JOIN estimated_cost_rate r USING (version_id)
QUALIFY j.version_id = max(j.version_id) OVER (PARTITION BY j.job)
