"""DataFrame-to-DataFrame transformations.

Operators take no file paths and never read the system time. Most are lazy and only build a query plan;
those that reuse an intermediate result checkpoint it, which triggers Spark jobs at call time.
"""
