"""Training datasets, classifiers, diagnostics, metrics and the model registry.

Row-level data stays on the executors. Only counts, coefficients, feature-by-feature matrices and fitted models are
collected to the process that submitted the job.
"""
