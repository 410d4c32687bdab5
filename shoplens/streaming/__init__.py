"""The streaming pipeline that keeps the store, KPIs, alerts and reports current."""
