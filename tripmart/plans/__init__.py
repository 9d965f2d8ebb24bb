"""Models, data tests, jobs, reports and the runnable queries with their reference SQL."""
