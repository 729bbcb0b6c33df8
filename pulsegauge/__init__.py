"""pulsegauge: post engagement analytics and popularity prediction on Spark.

The package turns raw tables of posts, interactions (likes, comments and other
reactions) and accounts into per-post engagement, profiles its distribution,
flags outliers, tests how likes and comments relate, and trains and evaluates a
logistic regression that predicts popular posts.  Every operator is a plain
function from DataFrames to a DataFrame, so jobs compose with
``DataFrame.transform`` and leave planning to Catalyst.

Subpackages:

* ``sources``   - declared schemas, readers and the ingestion jobs that clean raw exports.
* ``functions`` - column expressions (kind normalisation, code-point length, split hash,
  month keys) and the Student t tail probability.
* ``operators`` - engagement counts, descriptive statistics, outliers, inference,
  features, the model, its evaluation and data-quality checks.
* ``plans``     - end-to-end jobs that read a data folder, run operators and write tables.
* ``streaming`` - Structured Streaming jobs for live counts and like alerts.
"""

__version__ = "0.1.0"
