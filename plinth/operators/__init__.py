"""DataFrame transformations: spatial joins, ordering, partitioning and tiling."""
