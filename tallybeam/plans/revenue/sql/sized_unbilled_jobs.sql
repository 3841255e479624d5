SELECT job FROM revenue_model GROUP BY job HAVING bool_or(event_type = 'Size') AND sum(incremental_billed) = 0
