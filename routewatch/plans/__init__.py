"""The jobs: each public function of ``(spark, data_dir)`` reads the input tables of a
data folder and returns its result as a DataFrame. The reusable logic lives in
``routewatch.operators`` and takes DataFrames, so the same steps run on any source.
"""
