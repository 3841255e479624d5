SELECT entity_id AS job_id, place AS line_index,
       json_id(item, 'JobCostingID') AS job_costing_id,
       try_cast(left(json_text(item, 'Date'), 10) AS DATE) AS costing_date,
       json_text(item, 'JobCostTypeCategory') AS job_cost_type_category, json_text(item, 'Description') AS description,
       json_amount(item, 'Quantity') AS quantity, json_text(item, 'UOM') AS uom,
       json_amount(item, 'Rate') AS rate,
       json_amount(item, 'Extended') AS amount, json_text(item, 'Status') AS status
FROM latest_list_items WHERE list = 'job_costings'
