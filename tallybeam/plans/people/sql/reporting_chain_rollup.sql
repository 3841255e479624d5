WITH RECURSIVE people AS (
    SELECT associate_id, reports_to, annual_salary FROM current_headcount
    WHERE associate_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY associate_id)
),
chains (person, superior) AS (
    SELECT associate_id, reports_to FROM people
    UNION
    SELECT person, reports_to FROM chains JOIN people ON associate_id = superior
)
SELECT boss.associate_id,
       count(*) FILTER (below.reports_to = boss.associate_id) AS direct_reports,
       count(below.associate_id) AS total_reports,
       coalesce(sum(below.annual_salary), 0)::DECIMAL(28, 2) AS total_salary
FROM people boss
LEFT JOIN chains ON superior = boss.associate_id AND person <> superior
LEFT JOIN people below ON below.associate_id = person
GROUP BY boss.associate_id
