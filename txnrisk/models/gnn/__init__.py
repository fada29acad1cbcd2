"""Graph neural networks over the transaction-entity graph.

`blocks` partitions the graph across Spark and passes messages between partitions, `layers` implements each layer's
per-partition computation, and `network` holds the weights. `scoring`, `training` and `batches` build on these modules.
"""
