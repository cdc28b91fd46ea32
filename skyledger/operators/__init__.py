"""DataFrame -> DataFrame operators: cleaning, enrichment, quality, KPIs,
dashboards, features, graph, time series, models and explanations."""
