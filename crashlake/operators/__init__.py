"""DataFrame operators: staging rules, cleaning, joins, reports, quality checks and analyses."""
