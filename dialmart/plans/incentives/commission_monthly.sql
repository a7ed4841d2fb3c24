-- uses: commission_runs
SELECT * EXCLUDE (run) FROM commission_runs WHERE run = 'final'
