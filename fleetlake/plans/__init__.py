"""Complete jobs over a folder of tables.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the fleet tables (one parquet table per name), and returns a DataFrame.
Jobs whose purpose includes writing (a fact table, a quarantine, a landed
feed) write to a fresh run folder under the session's shared checkpoint
folder and return what they wrote, read back.
"""
