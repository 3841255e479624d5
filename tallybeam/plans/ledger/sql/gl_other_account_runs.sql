WITH elsewhere AS (SELECT * FROM described_gl_lines WHERE account_number <> '5055.00')
SELECT * FROM elsewhere SEMI JOIN elsewhere same_run USING (run_number) SEMI JOIN elsewhere same_batch USING (batch)
