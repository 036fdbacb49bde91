"""Descriptive statistics and k-means clustering as PySpark DataFrame jobs.

Subpackages:

* ``functions``: column expressions (number parsing, float floor division,
  finiteness checks, whitespace tokens);
* ``sources``: text readers, writers and line classification;
* ``operators``: statistics, histograms, order statistics, k-means, blob
  generation and run-time analysis over any DataFrame;
* ``plans``: the operators bound to a folder of Parquet tables;
* ``streaming``: the same statistics maintained by Structured Streaming.
"""
