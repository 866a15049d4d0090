"""kmerflow: DNA read mapping and sequence-file processing on Apache Spark.

Reads FASTA/FASTQ text into DataFrames, builds a sharded minimizer index of
an assembly, maps query reads by seed joins and colinear chaining, ingests
external-aligner output, and reports on all of it.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so tasks run
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
