"""feedwright: Spark-native preparation of machine-learning training data.

The package turns raw inputs of a training workload (labelled text files, object
store listings and copy state, decoded images, detection annotations, training
logs and model outputs) into tables that trainers and auditors read.  Every
operator is a plain function from DataFrames to DataFrames built on Spark SQL
expressions, so Catalyst plans, prunes and distributes the work; NumPy runs only
inside Arrow-batched pandas UDFs where pixels must be touched.

Sub-packages:

* ``functions`` - column expressions: keyed hashes, path parsing, words, logits.
* ``sources``   - readers and writers: tables, versioned tables, compaction.
* ``operators`` - the data work: ranks, splits, feeds, listings, detection,
  images, metrics, copies and training.
* ``plans``     - named jobs that read the raw tables of a data folder and run
  the operators end to end.
* ``streaming`` - incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"
