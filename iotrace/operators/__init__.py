"""DataFrame-to-DataFrame stages: selection, normalisation, features, sampling, metrics, models, reports."""
