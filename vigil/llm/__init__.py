"""Training-data operators over document, page and vector tables.

Each module holds one operator: a DataFrame -> DataFrame function with its own parameters, and a
thin job function taking (spark, data_dir).  Nothing else in the library imports this package.
"""
