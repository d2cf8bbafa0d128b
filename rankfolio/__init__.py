"""Cross-sectional equity research on Spark.

The library turns landed price, delisting, fundamental, macro and benchmark
files into clean return tables, resamples them to calendar periods, ranks
assets on trailing-return signals, forms equal-weight percentile and
long/short portfolios, and reports index levels, risk statistics and
benchmark-relative performance.

Every operator is a DataFrame transformation over long tables
(``asset x period`` rows, strategies as rows), so many assets and many
strategies run in one distributed plan.
"""

__version__ = "0.1.0"
