"""Model training and inference on Spark.

Dense layer weights are small and live on the driver as NumPy arrays; node
and edge sized data never leave the executors.  Each training step is a few
Spark jobs: the forward pass and the hand-written backward pass are joins and
aggregations over node and edge tables, and only weight-sized gradient sums
come back to the driver.
"""
