"""meterbill: monthly usage billing on Spark DataFrames.

Usage rows (client, usage type, unit of measure, quantity, price, time of use)
become three-level monthly bills: a total per client, a subtotal per unit of
measure and an item per usage type and price.  Missing prices are logged
without stopping a run.  Every step is a DataFrame transformation, so Catalyst
plans it and the work scales out with the cluster.
"""

__version__ = "0.1.0"
