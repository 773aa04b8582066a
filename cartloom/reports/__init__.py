"""The standard reports that are exported, charted and published as views.

Every report takes a model and respects its scope: for a model with multiple export folders, one
Spark job computes the report per folder and ``folder`` is the first column of the result.
"""
