"""Response prediction with Spark MLlib: training data, models, evaluation and forecasts."""
