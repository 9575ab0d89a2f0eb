"""Reports and marts over the silver and gold tables. All order statuses count as sales, including 'Cancelled'."""
