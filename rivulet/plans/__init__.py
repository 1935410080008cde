"""Jobs: the product pipeline and the reports and ingests built on it."""
