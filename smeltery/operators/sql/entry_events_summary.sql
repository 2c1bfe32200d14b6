${outside_summary}
