"""Models trained on the report log.

Each module builds training examples from accepted positions and can `fit` a model to them. The three
predictors use point-in-time features, with no data later than the example, so a saved model can score
reports as they arrive. They train only on examples whose outcome was known before a cutoff.
"""
