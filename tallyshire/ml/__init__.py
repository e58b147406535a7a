"""Model training, using MLlib where it is sufficient and custom Spark implementations otherwise."""
