"""A fraud model that jointly trains category embeddings, at any cardinality, and the layers that consume them.

A transaction's numeric features and embeddings are projected to a hidden vector and then to two logits. With no
non-linearity in between, the layers collapse into a single direction vector, and an embedding contributes only through
its dot product with that vector: its effect. Its gradient is therefore the direction times the summed residuals of its
rows. Each epoch sends one scalar per category to the transaction blocks that contain it and receives one back, so even
a category present in every row costs only one scalar per block.
"""
