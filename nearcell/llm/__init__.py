"""Corpus preparation for language model training: filtering, deduplication, privacy, tokenization and packing.

Nothing else in the library imports this subpackage. Unless documented otherwise, operators take a DataFrame of
documents with an integer `doc_id` and a `text` column. Multi-pass operators trigger Spark jobs eagerly and
materialize their results as Parquet under `spark.checkpoint.dir`, so the results survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
