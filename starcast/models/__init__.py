"""Rating predictors.

A predictor is a function ``(training, pairs, **parameters) -> DataFrame``. It returns ``pairs``
with an added ``prediction`` column, including for users and movies not seen in training.
"""
