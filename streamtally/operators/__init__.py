"""DataFrame operators: parsing, counting, running totals, rankings and topic monitoring."""
