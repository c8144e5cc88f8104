"""Spark-native feature engine for daily dish-demand forecasting.

Turns raw daily sales exports and point-of-sale receipts into cleaned daily
series, lagged demand features, label indexes, train/eval tables, and
gradient-boosted forecasts, as DataFrame plans that scale with the data.
"""
