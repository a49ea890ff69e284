"""Statistical models of customers, demand and prices.

Spark aggregates order lines into features or sufficient statistics. Predictive models train only
on order lines up to a cutoff and return the actual outcomes alongside their predictions.
"""
