"""skyledger: airline operations analytics on Spark.

Cleans raw flight, aircraft and weather feeds, checks their quality, computes
punctuality, cancellation and route KPIs, ranks airports on the route network,
builds pre-flight features, trains, evaluates and explains delay models and
forecasts daily hub load. Every job is a DataFrame plan that Catalyst optimises;
Python runs on executors only where no built-in operator can express the work
(betweenness, the per-hub booster, tree Shapley values).
"""

__version__ = "0.1.0"
