"""Demand, risk and assortment models, fitted on the cluster."""
