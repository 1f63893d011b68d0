"""Ready-made jobs: each reads a folder of input tables and returns a result DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the defaults the
project uses, and reads the tables it needs from ``tables_dir`` (one Parquet file or
folder per table). Jobs that must leave tables behind (quarantines, stored counts,
stream checkpoints) write them to a fresh folder under the session's checkpoint folder.
"""
