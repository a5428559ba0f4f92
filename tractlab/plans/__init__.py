"""Named analysis jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as Parquet (``tract_atlas.parquet`` and
so on). Each job reads only what it needs; Catalyst prunes the rest.
"""
