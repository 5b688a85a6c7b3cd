"""Built-in queries. Each takes a SparkSession and the directory of input tables.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. To write them
elsewhere, call the job in ``touchline.plans`` or ``touchline.streaming`` directly.
"""
