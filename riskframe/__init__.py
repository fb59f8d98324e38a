"""Detect rare events, such as fraudulent payments, in large labelled datasets with Spark."""

from riskframe.models import ClusterModel, LinearModel, Scaler

__all__ = ["ClusterModel", "LinearModel", "Scaler"]
