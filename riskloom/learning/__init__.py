"""Estimators and fitted models, implemented as `pyspark.ml` pipeline stages."""
