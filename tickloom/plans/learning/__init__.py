"""Machine learning on tick data. Feature engineering and all training passes run in Spark."""
