"""DataFrame-to-DataFrame operators: quality, medallion, merge, SCD, vault, serving."""
