"""Machine learning models trained with Spark on the Silver tables."""
