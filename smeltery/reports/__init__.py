"""Reports beyond the basic gold summary: revenue over time, amount distributions and traffic."""
