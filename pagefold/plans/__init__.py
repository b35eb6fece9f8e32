"""End-to-end jobs.

Each job takes a SparkSession and an archive folder and returns a DataFrame. Jobs that write data
also take an ``output`` folder, which defaults to a scratch folder that is kept until the program
exits.
"""
