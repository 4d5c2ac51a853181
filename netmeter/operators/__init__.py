"""DataFrame -> DataFrame building blocks of the batch and speed layers."""
