"""starwell: load and maintain a sales-and-expenses star-schema warehouse with Spark.

Sources (a workbook's four sheets, as Parquet, CSV or landed .xlsx files) are priced, cleaned and
keyed to a calendar, then either rebuild the warehouse (full load) or update it (Type 1 dimension
upserts and high-water-mark fact appends); the warehouse can be exported back into the sheet shapes.
"""
