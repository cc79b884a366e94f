"""Data mining on the star schema with Spark MLlib: features, delay classifiers, clustering and association rules."""
