"""marketpulse: market prices and financial-news sentiment as Spark DataFrame jobs.

Raw landed payloads (price-history JSON, quote JSON, RSS XML, article HTML and
model replies) are turned into typed tables, news is deduplicated and tagged
with listed companies, and classifier replies are voted into verdicts.  Every
step is a DataFrame transformation that Catalyst plans and Spark executes.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python code that runs inside Spark tasks (vectorized UDFs, grouped-map
    # functions, stream state handlers) is sent to executors by value, so the
    # executors need no installed copy of this package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
