"""Queries over the raw export tables: each is a function of ``(spark, folder)``.

| Module | Queries |
| --- | --- |
| ``cleaning_queries`` | decoding dates, temperatures and amounts; wide-table cleaning and unpivot; calendar; validation and quarantine; current daily rows |
| ``history_queries`` | lagged statistics (per series, pooled, per store, per brand), sliding windows and their join form, next-day rows, latest features, named features, recursive mean forecast |
| ``series_reports`` | gaps, repeated days, catalog, top dishes, quantiles, weather and holiday effects, stratified sample |
| ``encoding_queries`` | pooled and per-series label vocabularies and indexes, train-only fit |
| ``training`` | pooled and per-dish training tables, projection, split, preview, packed features; file-based job entry points |
| ``scoring`` | MAPE reports, boosted-tree models, hold-out, next-day and recursive forecasts, feature importances |
| ``forecasts`` | features as they were known, nightly runs, a model for each dish, backtests, model selection, scoring from saved files |
| ``monitoring`` | feature drift, forecast ranges |
| ``ticket_queries`` | receipt deduplication, item lines, tags, visits, hourly counts, channels, total checks, daily units, demand features, reconciliation with exports |
| ``source_queries`` | series keys from file paths; dataset description checks |
| ``exports`` | database tables, partitioned folders, day-range replacement, incremental refresh |
"""
