"""DataFrame transformations and estimators, independent of file layouts."""
