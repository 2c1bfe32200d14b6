"""Bronze, silver and gold event tables on Apache Spark."""
