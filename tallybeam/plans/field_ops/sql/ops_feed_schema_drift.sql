WITH census AS (
    SELECT feed, date_trunc('month', synced)::DATE AS month_start, shape AS path, json_type,
           count(*) AS value_count, count(DISTINCT delivery) AS document_count
    FROM document_values
    GROUP BY ALL
),
usual AS (
    SELECT feed, path, json_type AS usual_type FROM census WHERE json_type <> 'null'
    GROUP BY feed, path, json_type
    QUALIFY row_number() OVER (PARTITION BY feed, path ORDER BY sum(value_count) DESC, json_type) = 1
)
SELECT census.*,
       month_start = min(month_start) OVER of_path AND month_start > min(month_start) OVER of_feed AS is_new,
       month_start = max(month_start) OVER of_path AND month_start < max(month_start) OVER of_feed AS vanishes,
       json_type NOT IN ('null', usual_type) AS is_mistyped
FROM census LEFT JOIN usual USING (feed, path)
WINDOW of_feed AS (PARTITION BY feed), of_path AS (PARTITION BY feed, path)
