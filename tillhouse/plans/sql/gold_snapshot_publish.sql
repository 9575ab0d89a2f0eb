SELECT unnest(['first', 'stopped', 'rolled_back']) AS stage, * FROM (${earlier_feeds} FROM (${star_totals}))
UNION ALL
SELECT 'second', * FROM (${star_totals})
