"""iotrace: Spark-native processing of labelled storage I/O traces.

The package selects recordings by their JSON metadata, reconciles drifting
trace schemas, ingests them restartably, derives per-operation features, draws
repeatable samples and splits, and trains, tunes, evaluates and inspects
classifiers that separate benign from malicious operations. Every stage is a
DataFrame (or MLlib) job whose results are tables.

Subpackages:

* ``functions`` - column expressions (features, coercion, strict JSON, hashing);
* ``sources``   - readers and writers of the store, trace files and state tables;
* ``operators`` - DataFrame-to-DataFrame stages (selection, features, sampling,
                  metrics, models, model reports);
* ``plans``     - end-to-end jobs over a store (ingest, feature build, training);
* ``streaming`` - Structured Streaming forms of ingest and feature jobs.
"""
