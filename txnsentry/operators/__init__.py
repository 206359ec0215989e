"""DataFrame transformations for cleaning, profiling, sampling, scaling and evaluation."""
