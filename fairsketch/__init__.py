"""fairsketch: fair clustering audits, frequency sketches and word statistics on Spark.

Every operator takes and returns Spark DataFrames. Work that grows with the data runs as
Spark jobs (scans, projections, aggregations, joins, windows, streaming state); only
results bounded by the number of centres times their dimension, or by a sketch's
depth times width, are ever brought back to the driver.

Packages:

* ``fairsketch.functions`` - column expressions (integer parsing, squared distances,
  nearest-centre selection, sketch hashes, word splitting).
* ``fairsketch.sources`` - readers and writers for the input tables: item feeds, pickups,
  point files, documents, centre sets and sketch parameters.
* ``fairsketch.operators`` - the operators: cluster assignment and objectives, Lloyd and
  fair Lloyd k-means, item frequencies and top-k, Count-Min and Count Sketch, word counts,
  keyed merges into stored tables.
* ``fairsketch.streaming`` - Structured Streaming versions of the frequency operators.
* ``fairsketch.plans`` - ready-made jobs that read a folder of input tables and return a
  result DataFrame.
"""

__version__ = "0.1.0"
