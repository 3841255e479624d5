WITH RECURSIVE lines AS (
    SELECT 'JC' AS side, row_id, dbid, batch, full_account, job, accounting_date, amount::DECIMAL(28, 2) AS amount
    FROM job_cost_lines
    UNION ALL
    SELECT 'GL', row_id, dbid, batch, account, job, accounting_date,
           (coalesce(debit, 0) + coalesce(credit, 0)) * if(try_cast(right(account, 7) AS DOUBLE) < 5000, -1, 1)
    FROM gl_txn
    WHERE NOT deleted AND floor(try_cast(right(account, 7) AS DOUBLE) / 1000) IN (4, 5, 6, 7)
),
queued AS MATERIALIZED (
    SELECT side, row_id, accounting_date AS day, queue,
           row_number() OVER (PARTITION BY queue, side ORDER BY accounting_date, row_id) AS place
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY dbid, batch, full_account, amount, last_day(accounting_date)) AS queue
        FROM lines
        WHERE batch IS NOT NULL AND full_account IS NOT NULL AND amount IS NOT NULL AND accounting_date IS NOT NULL
    )
),
asking AS MATERIALIZED (
    SELECT j.queue, j.place, j.row_id, j.day, count(g.row_id) AS too_old
    FROM queued j LEFT JOIN queued g ON g.side = 'GL' AND g.queue = j.queue AND g.day < j.day - 14
    WHERE j.side = 'JC'
    GROUP BY ALL
),
-- Each turn serves one job-cost line of every queue, and notes how far the ledger lines are used up.
turns (queue, place, used, jc_id, gl_id) AS (
    SELECT queue, 0::BIGINT, 0::BIGINT, NULL::BIGINT, NULL::BIGINT FROM asking WHERE place = 1
    UNION ALL
    SELECT t.queue, j.place, coalesce(g.place, t.used), j.row_id, g.row_id
    FROM turns t
    JOIN asking j ON j.queue = t.queue AND j.place = t.place + 1
    LEFT JOIN queued g ON g.side = 'GL' AND g.queue = t.queue AND g.place = greatest(t.used, j.too_old) + 1
                      AND g.day <= j.day + 14
),
partners (side, row_id, partner_row_id) AS (
    SELECT 'JC', jc_id, gl_id FROM turns UNION ALL SELECT 'GL', gl_id, jc_id FROM turns
)
SELECT * FROM lines LEFT JOIN partners USING (side, row_id)
