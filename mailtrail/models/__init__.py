"""Predictive models on email history. Features and training run on Spark using pre-cutoff data."""
