"""Revenue models trained on the panel's market features.

County-years with revenue are split by year: one year is held out for testing and the rest are
used for training. Jobs return an empty DataFrame when the training set is empty.
"""
