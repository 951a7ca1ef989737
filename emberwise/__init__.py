"""emberwise: Spark-native underwriting and retention analytics.

The library cleans and profiles raw fire-insurance policy files, builds risk
and churn features, trains and evaluates MLlib models, scores whole
portfolios, applies retention rules, and prepares and validates the data that
flows into and out of fine-tuned language models.

Layout:

* ``emberwise.functions``: Column -> Column helpers (text, numbers, dates, JSON).
* ``emberwise.sources``: readers and writers for the raw tables and files.
* ``emberwise.operators``: DataFrame -> DataFrame building blocks and estimators.
* ``emberwise.plans``: end-to-end jobs with the signature ``(spark, tables_dir)``.
* ``emberwise.streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
