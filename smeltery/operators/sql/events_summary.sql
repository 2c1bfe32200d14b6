${feed_summary}
