"""DataFrame-to-DataFrame transformations, independent of storage paths and hard-coded dates."""
