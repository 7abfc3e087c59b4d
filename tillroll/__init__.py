"""tillroll: a Spark-native retail sales warehouse.

Ingests six raw retail sources (user accounts, card documents, store
service replies, the product catalogue, orders and sale times), cleans them
with native DataFrame expressions, loads them into a star schema and answers
sales questions over it.  Everything is a plain function from DataFrames to
DataFrames; Spark plans and runs the work.
"""

__version__ = "0.1.0"
