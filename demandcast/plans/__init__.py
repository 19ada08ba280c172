"""Jobs: each reads the tables of a data folder and returns (and where asked, writes) one result.

Every job takes ``(spark, tables_dir)`` first. Jobs that write put their output in a fresh folder
under the session's shared root (``spark.checkpoint.dir``) unless given a folder.
"""
