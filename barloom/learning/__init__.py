"""Small forecasting models built on the features. Spark aggregates the examples into sufficient statistics."""
