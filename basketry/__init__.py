"""Market-basket analytics on Spark.

Turns till lines into baskets, mines frequent itemsets and association rules,
recommends items for whole tables of baskets (by rules, popularity or a
learned ranker) and compares recommenders by leave-one-out hit rate, MAP and
coverage.  Every operator is a DataFrame -> DataFrame function.
"""

__version__ = "0.1.0"
