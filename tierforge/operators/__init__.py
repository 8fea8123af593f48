"""DataFrame transformations, parameterized by keys, columns and limits.

Every operator assumes skewed data, where one key may hold a third of the rows. Hot keys are
pre-aggregated before the shuffle, split into ordered ranges, or joined in a way that lets Spark
split them across tasks.
"""
