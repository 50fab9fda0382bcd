"""weft: batch analytics for text, daily price series and sparse matrices on Spark.

Every operator is a function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and leaves planning to Catalyst.  Sub-packages:

* ``functions``  column expressions (tokenizers, parsers, predicates)
* ``operators``  DataFrame-to-DataFrame building blocks (grouping, top-k, joins,
  sparse-matrix algebra, similarity, TF-IDF, sketches, record selection)
* ``sources``    readers and writers for text, delimited, binary and keyed files
* ``plans``      end-to-end analyses that read named tables from a folder
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
