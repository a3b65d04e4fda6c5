"""Ready-to-run plans over a folder of stored tables.

Each function takes a SparkSession and the folder holding the six tables
(``<name>.parquet``) and returns the analysis as a DataFrame.  Jobs that
write output take an output folder, or use a fresh folder under the
session's checkpoint folder.
"""
