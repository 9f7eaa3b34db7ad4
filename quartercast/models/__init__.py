"""Prediction models. Any object whose ``transform`` adds a ``prediction`` column can be used in their place."""
