"""tessera: Spark-native jobs for retail analysis, wine profiling and clustering,
sparse-vector classification and directed people graphs.

Every operator takes and returns DataFrames; the heavy lifting always runs as
Spark SQL / MLlib plans so that it scales with the cluster, while only
model-sized state (centroids, category maps, convergence counts) reaches the
Spark driver.
"""

__version__ = "0.1.0"
