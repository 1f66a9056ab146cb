"""Party master data for a group insurer, built with Spark from relational exports."""
