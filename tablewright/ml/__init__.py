"""Feature preparation, feature selection, models and model evaluation.

Every estimator has a fit step, which uses only the rows passed to it, and a separate transform or
predict step.
"""
