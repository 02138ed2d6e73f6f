"""End-to-end jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under the cluster's
shared checkpoint directory.
"""
