"""Jobs: business questions, analytics, data quality and warehouse loads."""
