"""pulsekit: risk-factor analytics for health-survey tables on Apache Spark.

The package loads delivered survey records (typed tables, raw CSV lines, LibSVM
exports and a stream of intake events), resolves each respondent's current
record, screens risk factors by Spearman correlation against the heart-disease
outcome, encodes rows as sparse or hashed feature vectors, and trains, scores,
saves and inspects logistic regression models.  Every job is a DataFrame or
``pyspark.ml`` plan, so the work stays on the executors.

Layout:

* ``survey``      -- the indicator names, feature layouts and hashed slots.
* ``functions``   -- column expressions for text parsing and value rules.
* ``sources``     -- readers and writers: tables, CSV lines, LibSVM, models, intake.
* ``operators``   -- record resolution, correlation, encoding, splits, metrics,
                     scoring, training, data-quality and approximate reports.
* ``plans``       -- end-to-end jobs, each a function of (spark, data_dir).
* ``streaming``   -- Structured Streaming jobs over landing folders.
"""

__all__ = ["survey"]
