"""Lending business logic: DataFrame transformations that build features from each extract."""
